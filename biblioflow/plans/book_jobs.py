"""Book view jobs: the merged view, lookups, availability and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biblioflow.config import job_dir
from biblioflow.operators import analytics, paging
from biblioflow.operators import catalogue as ops
from biblioflow.operators.events import admit_requests
from biblioflow.plans import inputs
from biblioflow.sources.tables import read_table

READER_PAGE_SIZE = 8


def books_with_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every consolidated ISBN with its current stock from the snapshot."""
    return inputs.books(spark, data_dir)


def stock_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved stock entry of each requested ISBN, catalogue or not."""
    return ops.lookup_stock(read_table(spark, data_dir, "loan_requests"), inputs.snapshot(spark, data_dir))


def book_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged book entry of each requested ISBN."""
    return ops.lookup_books(read_table(spark, data_dir, "loan_requests"), inputs.books(spark, data_dir))


def book_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Availability of every book as shown to readers."""
    return ops.book_availability(inputs.books(spark, data_dir))


def catalogue_page(spark: SparkSession, data_dir: str, page: int = 2, size: int = 10) -> DataFrame:
    """One page of the merged book view in first-seen order."""
    return paging.catalogue_page(inputs.books(spark, data_dir), page, size)


def page_summary(spark: SparkSession, data_dir: str, size: int = READER_PAGE_SIZE) -> DataFrame:
    """Paging summary for the reader interface's page size."""
    return paging.page_summary(inputs.books(spark, data_dir), size)


def catalogue_pages(spark: SparkSession, data_dir: str, size: int = READER_PAGE_SIZE) -> DataFrame:
    """The browsable catalogue cut into pages of eight.

    Ranking reads its input three times (count, range boundaries,
    numbering), so the book view is stored once and ranked from there.
    """
    path = job_dir(spark, data_dir, "catalogue_pages") + "/books"
    inputs.books(spark, data_dir).write.mode("overwrite").parquet(path)
    return paging.catalogue_pages(spark.read.parquet(path), size)


def request_outcomes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrow and return requests judged against the book view, counted per day, kind and status."""
    requests = read_table(spark, data_dir, "loan_requests")
    decisions = admit_requests(requests, inputs.books(spark, data_dir), keep=("kind", "requested_at"))
    return analytics.request_outcomes_per_day(
        decisions.withColumnRenamed("request_kind", "kind").withColumnRenamed("request_requested_at", "requested_at")
    )
