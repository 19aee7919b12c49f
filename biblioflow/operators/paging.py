"""Ranking and paging of the merged book view in first-seen order.

A global rank is computed without moving all rows to one task: Spark deals
the rows to tasks by ranges of the order column and sorts each range, rows
are numbered within their range, and each range is shifted by the number
of rows in the ranges before it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioflow.config import run_dir


def global_rank(df: DataFrame, order_col: str, rank_col: str = "rank", ranges: int | None = None, group: str | None = None) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... by ascending ``order_col`` (values must be unique, not NULL).

    With ``group``, rows are ranked within each value of that column (not
    NULL).  The sorted ranges are stored once, so that their sizes and
    their rows come from the same cut.  ``ranges`` defaults to the number
    of shuffle partitions.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, "ranked")
    groups = [group] if group else []
    cut = df.repartitionByRange(*([ranges] if ranges else []), *groups, order_col).sortWithinPartitions(*groups, order_col)
    # The id counts rows within a task, below the number of the task.
    cut.withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("_range", F.shiftright("_id", 33))
    sizes = stored.groupBy("_range", *groups).agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    # One row per range and group: the offsets fit in a single small window and a broadcast.
    before = F.sum("_n").over(Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_range", *groups, (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return (
        stored.join(F.broadcast(offsets), ["_range", *groups])
        .withColumn(rank_col, (F.col("_offset") + F.col("_id")).cast("bigint"))
        .select(*df.columns, rank_col)
    )


def _check(page: int, size: int) -> None:
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")


def catalogue_page(books: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """Books ranked ``(page - 1) * size + 1`` to ``page * size`` by first-seen order.

    Spark keeps a per-partition top ``page * size`` and merges them, so a
    page costs no full sort.
    """
    _check(page, size)
    start = (page - 1) * size
    top = books.orderBy("first_row_order").offset(start).limit(size)
    # At most `size` rows remain, so numbering them in one task is cheap.
    rank = F.row_number().over(Window.orderBy("first_row_order")) + F.lit(start)
    return top.select(rank.cast("bigint").alias("rank"), *books.columns)


def catalogue_pages(books: DataFrame, size: int = 8, ranges: int | None = None) -> DataFrame:
    """Every book with its page and position, pages of ``size`` in first-seen order."""
    _check(1, size)
    ranked = global_rank(books, "first_row_order", "_rank", ranges)
    page = F.ceil(F.col("_rank") / F.lit(size)).cast("bigint")
    return ranked.select(
        page.alias("page"),
        (F.col("_rank") - F.lit(size) * (page - 1)).cast("int").alias("position"),
        "isbn",
        "titre",
        "auteur",
        "categorie",
        "date_publication",
        "stock_initial",
        "stock_actuel",
    )


def page_summary(books: DataFrame, size: int = 8) -> DataFrame:
    """One row per page 1 .. n_pages + 1 with the paging flags and the number of books.

    Only the book count reaches the driver; the page rows are generated
    by a distributed range.
    """
    _check(1, size)
    spark = books.sparkSession
    total = books.count()
    n_pages = math.ceil(total / size)
    p = F.col("id")
    n_books = F.greatest(F.least(F.lit(total) - (p - 1) * size, F.lit(size)), F.lit(0))
    return spark.range(1, n_pages + 2).select(
        p.cast("int").alias("page"),
        F.lit(size).cast("int").alias("size"),
        F.lit(total).cast("bigint").alias("total"),
        F.lit(n_pages).cast("bigint").alias("n_pages"),
        (p > 1).alias("has_prev"),
        (p * size < F.lit(total)).alias("has_next"),
        n_books.cast("bigint").alias("n_books"),
    )
