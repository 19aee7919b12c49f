"""Operators that prepare text for language-model training.

Each module holds one operator over plain DataFrames and, beside it, a job
of ``(spark, data_dir)`` that applies the operator to a stored table.
Nothing else in the library imports this subpackage.
"""
