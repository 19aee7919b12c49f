"""Stock jobs: reading the saved snapshot, decoding the log, the ledger,
replays and snapshot export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.config import job_dir, stream_dir
from biblioflow.operators import events as event_ops
from biblioflow.operators import stock as stock_ops
from biblioflow.operators.analytics import most_borrowed
from biblioflow.operators.paging import global_rank
from biblioflow.operators.reconcile import reconcile_isbns
from biblioflow.plans import inputs
from biblioflow.sources import stock_json
from biblioflow.sources.tables import read_table, read_table_stream
from biblioflow.streaming.runner import read_stored, run_available


def read_stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the saved snapshot documents; unreadable document paths are written aside."""
    docs = inputs.snapshot_documents(spark, data_dir)
    stock_json.unreadable_documents(docs).write.mode("overwrite").parquet(
        job_dir(spark, data_dir, "read_stock_snapshot") + "/unreadable"
    )
    return stock_json.snapshot_rows(docs)


def unreadable_snapshot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths of the snapshot documents that could not be read."""
    return stock_json.unreadable_documents(inputs.snapshot_documents(spark, data_dir))


def decode_lending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable logged events, typed, with a normalised quantity."""
    return inputs.events(spark, data_dir)


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged events that are unusable or carry an unknown action, delivered to a sink of their own as the log is followed."""
    root = stream_dir(spark, "rejected_events", read_table(spark, data_dir, "lending_events"))
    rejects = event_ops.rejected_events(read_table_stream(spark, data_dir, "lending_events"))
    writer = rejects.writeStream.format("parquet").option("path", f"{root}/rejects")
    run_available(writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    return read_stored(spark, f"{root}/rejects", "seq BIGINT, value STRING, reason STRING")


def stored_events(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Decode the log once into a compact stored table (``isbn, seq, action, quantite``).

    The ledger reads its events twice (per-event rows and per-chunk
    summaries); reading a stored table avoids parsing every JSON payload
    twice.
    """
    path = job_dir(spark, data_dir, job) + "/decoded_events"
    inputs.events(spark, data_dir).select("isbn", "seq", "action", "quantite").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock of each ISBN after every logged event."""
    events = stored_events(spark, data_dir, "stock_ledger")
    return stock_ops.stock_ledger(events, inputs.snapshot(spark, data_dir))


def floor_hit_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans that asked for more copies than the stock held."""
    events = stored_events(spark, data_dir, "floor_hit_loans")
    detail = stock_ops.stock_ledger_detail(events, inputs.snapshot(spark, data_dir))
    return stock_ops.floor_hit_loans(detail)


def stock_batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing stock after replaying the whole log onto the snapshot, stored as a table."""
    out = job_dir(spark, data_dir, "stock_batch_replay") + "/closing_stock"
    stock_ops.closing_stock(inputs.events(spark, data_dir), inputs.snapshot(spark, data_dir)).write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out)


def median_seq(log: DataFrame) -> int:
    """The median log position (the lower middle one for an even count), found in ranges; -1 for an empty log."""
    n = log.count()
    middle = global_rank(log.select("seq"), "seq", "_rank").where(F.col("_rank") == (n + 1) // 2).first()
    return -1 if middle is None else middle["seq"]


def stock_replay_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in two daily-style runs: the first half onto the snapshot, stored,
    then the second half onto the stored result."""
    root = job_dir(spark, data_dir, "stock_replay_incremental")
    cut = median_seq(read_table(spark, data_dir, "lending_events"))
    decoded = stored_events(spark, data_dir, "stock_replay_incremental")
    first = f"{root}/run1_closing_stock"
    stock_ops.closing_stock(decoded.where(F.col("seq") <= cut), inputs.snapshot(spark, data_dir)).write.mode(
        "overwrite"
    ).parquet(first)
    stored = spark.read.parquet(first)
    second = f"{root}/run2_closing_stock"
    stock_ops.closing_stock(decoded.where(F.col("seq") > cut), stored).write.mode("overwrite").parquet(second)
    return spark.read.parquet(second)


def stock_snapshot_export(spark: SparkSession, data_dir: str, shards: int | None = None) -> DataFrame:
    """Write the closing stock as sharded ISBN-keyed JSON documents and read them back."""
    root = job_dir(spark, data_dir, "stock_snapshot_export")
    closing = f"{root}/closing_stock"
    stock_ops.closing_stock(inputs.events(spark, data_dir), inputs.snapshot(spark, data_dir)).write.mode(
        "overwrite"
    ).parquet(closing)
    stock = spark.read.parquet(closing)
    n_docs = shards if shards is not None else stock_json.shards_for(stock.count())
    path = f"{root}/snapshot"
    stock_json.write_snapshot(stock, path, n_docs)
    back = stock_json.snapshot_rows(stock_json.read_snapshot_files(spark, path))
    return back.select("isbn", "stock_initial", "stock_actuel")


def stock_catalogue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISBNs found in the catalogue, the snapshot or the log, with where each occurs."""
    return reconcile_isbns(
        inputs.catalogue(spark, data_dir), inputs.snapshot_table_rows(spark, data_dir), inputs.events(spark, data_dir)
    )


def most_borrowed_books(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten ISBNs with the most copies lent over the whole log, with title and author."""
    return most_borrowed(inputs.events(spark, data_dir), inputs.books(spark, data_dir), k)


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable logged events whose intake time is an hour or more before the broker stored them."""
    return event_ops.late_events(inputs.events(spark, data_dir))
