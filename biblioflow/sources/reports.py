"""Report files: Parquet reports, one-file CSV reports and word-count text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.sources.csv_catalogue import CSV_OPTIONS

_WRITE_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_parquet_report(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet report at ``path``, replacing the previous one."""
    df.write.mode("overwrite").parquet(path)


def write_single_csv(df: DataFrame, path: str, order: list[Column]) -> None:
    """Write a bounded report as one CSV file with a header, rows in ``order``.

    The report is moved to one task only after aggregation, so this is for
    results whose size is bounded (a top-k, one row per year).  Quotes
    inside fields are doubled; NULL is an empty field.
    """
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").options(**_WRITE_CSV).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV report folder back (the file name inside is not known in advance)."""
    options = dict(CSV_OPTIONS)
    options.update({"header": "true", "multiLine": "true"})
    return spark.read.options(**options).schema(schema).csv(path)


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write ``word<TAB>count`` lines ascending by word in code-point order.

    The sort is a range-partitioned shuffle: part files are each sorted and
    follow each other in word order.
    """
    lines = counts.orderBy("word").select(F.concat_ws("\t", F.col("word"), F.col("count").cast("string")).alias("value"))
    lines.write.mode("overwrite").text(path)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>count`` lines back as ``word, count``."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(
        parts.getItem(0).alias("word"), parts.getItem(1).cast("bigint").alias("count")
    )
