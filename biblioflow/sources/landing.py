"""Landing catalogue lines as a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_catalogue(lines: DataFrame, dest: str) -> DataFrame:
    """Store ``lines`` at ``dest`` (replacing the previous copy) and return the manifest.

    Cells are stored unchanged with their ``row_order``, so file order
    survives and repeated lines are landed as they are.  The manifest has
    one row per ``source_file``: ``n_rows``, ``first_row_order`` and
    ``last_row_order``, computed from the stored copy.
    """
    lines.write.mode("overwrite").parquet(dest)
    landed = lines.sparkSession.read.parquet(dest)
    return landed.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        F.min("row_order").alias("first_row_order"),
        F.max("row_order").alias("last_row_order"),
    )
