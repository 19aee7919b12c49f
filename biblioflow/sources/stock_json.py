"""ISBN-keyed JSON stock snapshot documents.

A snapshot is a set of documents, each one JSON object mapping an ISBN to
``{"stock_initial": n, "stock_actuel": m}``.  Documents are parsed in
parallel, one per row; a document cut off mid-write, or one that repeats a
key, contributes no rows and is listed as unreadable instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.functions import field, json_type, parse_object
from biblioflow.sources.lines import decoded_path

SNAPSHOT_COLUMNS = ["isbn", "stock_initial", "stock_actuel"]


def _json_integer(fv):
    """The value as BIGINT when it is a JSON integer within range, else NULL."""
    return F.when(json_type(fv) == "BIGINT", F.try_variant_get(fv, "$", "bigint"))


def snapshot_rows(documents: DataFrame) -> DataFrame:
    """``path, isbn, stock_initial, stock_actuel`` for every entry of every readable document.

    ``documents`` has one row per document with columns ``path`` and
    ``body``.  Keys are kept exactly as written; a field that is absent,
    null or not a JSON integer gives NULL; extra fields are ignored.
    """
    parsed = documents.select("path", parse_object(F.col("body")).alias("_doc"))
    # Exploding a NULL map yields no rows, so unreadable documents drop out
    # without a filter (a filter would be pushed down and parse each body twice).
    entries = parsed.select(
        "path",
        F.explode(F.try_variant_get(F.col("_doc"), "$", "map<string,variant>")).alias("isbn", "_entry"),
    )
    return entries.select(
        "path",
        "isbn",
        _json_integer(field(F.col("_entry"), "stock_initial")).alias("stock_initial"),
        _json_integer(field(F.col("_entry"), "stock_actuel")).alias("stock_actuel"),
    )


def unreadable_documents(documents: DataFrame) -> DataFrame:
    """Paths of documents that are not one JSON object without repeated keys."""
    return documents.where(parse_object(F.col("body")).isNull()).select("path")


def snapshot_entries(rows: DataFrame) -> DataFrame:
    """The snapshot as one entry per ISBN; when a key is in several documents the greatest path wins."""
    return rows.groupBy("isbn").agg(
        F.max_by(F.struct("stock_initial", "stock_actuel"), F.col("path")).alias("_e")
    ).select("isbn", "_e.stock_initial", "_e.stock_actuel")


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshot documents written as files: one row per file, ``path, body``."""
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        decoded_path(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("body")
    )


def snapshot_documents(stock: DataFrame, shards: int) -> DataFrame:
    """Group stock rows into ``shards`` JSON documents: ``shard, body``.

    Each ISBN goes to exactly one document, chosen by a hash of its exact
    text; NULL stock values are written as JSON null.  A document holds
    about ``rows / shards`` entries, so callers size ``shards`` to the data
    (see :func:`shards_for`).
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    entry = F.struct(
        F.col("isbn"),
        F.struct(F.col("stock_initial").cast("bigint").alias("stock_initial"),
                 F.col("stock_actuel").cast("bigint").alias("stock_actuel")),
    )
    return (
        stock.where(F.col("isbn").isNotNull())
        .withColumn("shard", F.pmod(F.xxhash64("isbn"), F.lit(shards)).cast("int"))
        .groupBy("shard")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("_doc"))
        .select("shard", F.to_json("_doc", {"ignoreNullFields": "false"}).alias("body"))
    )


def shards_for(n_rows: int, entries_per_document: int = 600) -> int:
    """Number of documents that keeps each near ``entries_per_document`` entries."""
    return max(1, -(-n_rows // entries_per_document))


def write_snapshot(stock: DataFrame, path: str, shards: int) -> None:
    """Write the stock as ``shards`` JSON documents under ``path``, replacing what was there.

    Each document is one file holding one JSON object; a task writes many.
    """
    snapshot_documents(stock, shards).select("body").write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)
