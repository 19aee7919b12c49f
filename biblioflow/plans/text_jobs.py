"""Word jobs over the stored text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biblioflow.config import job_dir
from biblioflow.operators import words
from biblioflow.sources.reports import read_word_counts, write_word_counts
from biblioflow.sources.tables import read_table


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every stored text line."""
    return words.tokenize(read_table(spark, data_dir, "text_lines"))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words over all lines and write ``word<TAB>count`` lines sorted by word."""
    out = job_dir(spark, data_dir, "word_count_job") + "/counts"
    write_word_counts(words.word_count(read_table(spark, data_dir, "text_lines")), out)
    return read_word_counts(spark, out)
