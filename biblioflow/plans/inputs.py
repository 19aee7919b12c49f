"""The inputs every job starts from, built lazily from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biblioflow.operators.catalogue import books_with_stock, clean_catalogue, consolidate_catalogue
from biblioflow.operators.events import decode_events
from biblioflow.sources.stock_json import snapshot_entries, snapshot_rows
from biblioflow.sources.tables import read_table, spread_thin


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdings")


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalogue rows."""
    return clean_catalogue(holdings(spark, data_dir))


def snapshot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved snapshot documents (``path, body``), spread over all cores when stored in few files."""
    return spread_thin(read_table(spark, data_dir, "stock_shards").select("path", "body"))


def snapshot_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the readable snapshot documents: ``path, isbn, stock_initial, stock_actuel``."""
    return snapshot_rows(snapshot_documents(spark, data_dir))


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved snapshot, one entry per ISBN."""
    return snapshot_entries(snapshot_table_rows(spark, data_dir))


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged book view."""
    return books_with_stock(consolidate_catalogue(catalogue(spark, data_dir)), snapshot(spark, data_dir))


def lending_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged messages, spread over all cores when stored in few files (JSON decoding is row-heavy)."""
    return spread_thin(read_table(spark, data_dir, "lending_events"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable decoded lending events."""
    return decode_events(lending_log(spark, data_dir))
