"""Streaming stock consumer.

Keeps the current stock of every ISBN from the loan and return topic.
Every micro-batch stores its decoded events under the chunk of log
positions they fall into, then folds again the chunks it touched, reading
no others.  The stock is those chunk summaries combined in log order on top
of a saved snapshot, so neither the order of arrival nor the cut into
micro-batches matters, and no step gathers the events of one ISBN beyond a
chunk in one task.

A batch writes only folders of its own id and reads only ids up to it: one
repeated after a failure replaces what it wrote.  Malformed and bad-ISBN
messages are quarantined by a second query.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from biblioflow.operators import stock
from biblioflow.operators.events import decode_events, rejected_events
from biblioflow.sources.event_log import after_positions, as_log
from biblioflow.streaming.runner import read_batches, run_available

EVENT_SCHEMA = "isbn STRING, partition INT, seq BIGINT, action STRING, quantite BIGINT, chunk BIGINT"
SUMMARY_SCHEMA = "isbn STRING, chunk BIGINT, a DECIMAL(30,0), m_min DECIMAL(30,0), n BIGINT"
POSITION_SCHEMA = "partition INT, last_seq BIGINT"


@dataclass(frozen=True)
class ConsumerPaths:
    """Folders of one consumer: its checkpoints, stored events, chunk summaries, saved positions and quarantine."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def positions(self) -> str:
        return f"{self.root}/positions"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def stock_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/stock"

    @property
    def rejects_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/rejects"


def logged_events(messages: DataFrame) -> DataFrame:
    """Usable events of the log with the chunk of their position."""
    events = decode_events(messages, keep=("partition",))
    return events.select("isbn", "partition", "seq", "action", "quantite", stock.chunk_of(F.col("seq")).alias("chunk"))


def chunk_folder(paths: ConsumerPaths, decode: Callable[[DataFrame], DataFrame] = logged_events):
    """A ``foreachBatch`` function that stores a micro-batch's events and folds the chunks they touch.

    ``decode`` turns messages into events with ``isbn, partition, seq,
    action, quantite, chunk``; ``seq`` is anything that orders the events
    of an ISBN, and chunks ascend with it.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark, touched = batch.sparkSession, Observation()
        events = decode(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        observed = events.observe(touched, F.collect_set("chunk").alias("chunks"))
        observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("chunk", "batch_id").parquet(paths.events)
        folders = [f"{paths.events}/chunk={chunk}" for chunk in sorted(touched.get["chunks"])]
        if not folders:
            return
        stored = spark.read.schema(events.schema).option("basePath", paths.events).parquet(*folders).where(F.col("batch_id") <= batch_id)
        own, earlier = stored.where(F.col("batch_id") == batch_id), stored.where(F.col("batch_id") < batch_id)
        again = earlier.join(own.select("isbn", "chunk").distinct(), ["isbn", "chunk"], "left_semi").select(own.columns)
        stock.chunk_summaries(own.unionByName(again)).write.mode("overwrite").parquet(f"{paths.changes}/batch_id={batch_id}")

    return fold


def run_consumer(messages: DataFrame, root: str, available_now: bool = True, quarantine: bool = True, after: dict[int, int] | None = None):
    """Start (or resume, from the checkpoints under ``root``) the consumer.

    ``messages`` is the topic, with the columns of a Kafka source or of an
    archived log (``seq, payload, logged_at``).  Only messages beyond the
    position that ``after`` gives for their partition are applied.  Returns
    the streaming queries: the stock query, then the quarantine query
    unless ``quarantine`` is off.  With ``available_now`` they stop once
    the available input is processed.
    """
    paths, log = ConsumerPaths(root), after_positions(as_log(messages), after or {})
    stock_writer = log.writeStream.foreachBatch(chunk_folder(paths)).option("checkpointLocation", paths.stock_checkpoint)
    reject_writer = (
        rejected_events(log)
        .writeStream.format("parquet")
        .option("path", paths.rejects)
        .option("checkpointLocation", paths.rejects_checkpoint)
    )
    if available_now:
        stock_writer = stock_writer.trigger(availableNow=True)
        reject_writer = reject_writer.trigger(availableNow=True)
    if not quarantine:
        return (stock_writer.start(),)
    return stock_writer.start(), reject_writer.start()


def consume(messages: DataFrame, root: str, quarantine: bool = True, after: dict[int, int] | None = None) -> None:
    """Process all available messages and return once the queries are done."""
    for query in run_consumer(messages, root, available_now=True, quarantine=quarantine, after=after):
        run_available(query)


def _totals(spark: SparkSession, changes_path: str) -> DataFrame:
    """Event totals per ISBN from the last summary of each of its chunks."""
    changes = read_batches(spark, changes_path, SUMMARY_SCHEMA)
    last = F.max_by(F.struct("a", "m_min", "n"), "batch_id").alias("last")
    return stock.summary_totals(changes.groupBy("isbn", "chunk").agg(last).select("isbn", "chunk", "last.*"))


def latest_changes(spark: SparkSession, changes_path: str, seed: DataFrame) -> DataFrame:
    """Current stock and number of events of the ISBNs that events touched."""
    return stock.touched(_totals(spark, changes_path), seed)


def current_stock(spark: SparkSession, changes_path: str, seed: DataFrame) -> DataFrame:
    """Current stock of every ISBN that is a seed key or has an event."""
    return stock.closed(_totals(spark, changes_path), seed)


def applied_events(spark: SparkSession, root: str, after_batch: int = -1) -> DataFrame:
    """Per ISBN with events: where its last one stands (``partition, last_offset``) and ``n_new``, those applied after a micro-batch."""
    events = read_batches(spark, ConsumerPaths(root).events, EVENT_SCHEMA)
    return events.groupBy("isbn").agg(
        F.max_by("partition", "seq").alias("partition"),
        F.max("seq").alias("last_offset"),
        F.count_if(F.col("batch_id") > after_batch).alias("n_new"),
    )


def folded_positions(spark: SparkSession, changes_path: str, after: dict[int, int] | None = None) -> dict[int, int]:
    """The position reached in each partition: its last applied event, or where the consumer started."""
    changes = read_batches(spark, changes_path, POSITION_SCHEMA)
    reached = changes.groupBy("partition").agg(F.max("last_seq").alias("last_seq")).collect()  # one row per topic partition
    return {**(after or {}), **{row.partition: row.last_seq for row in reached}}


def last_batch(spark: SparkSession, path: str) -> int:
    """The highest micro-batch id stored under ``path``, -1 if none."""
    found = read_batches(spark, path, POSITION_SCHEMA).agg(F.max("batch_id")).first()[0]
    return -1 if found is None else found


def save_positions(spark: SparkSession, positions: dict[int, int], path: str) -> None:
    """Write one row per topic partition, replacing what was at ``path``."""
    spark.createDataFrame(sorted(positions.items()), POSITION_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def read_positions(spark: SparkSession, path: str) -> dict[int, int]:
    return {row.partition: row.last_seq for row in spark.read.schema(POSITION_SCHEMA).parquet(path).collect()}


def resume_consumer(messages: DataFrame, root: str) -> int:
    """Apply what the topic holds beyond the positions saved by earlier calls, and save the new ones.

    Returns the micro-batch after which the last call that found events
    began, so a call that finds none changes nothing.
    """
    spark, paths = messages.sparkSession, ConsumerPaths(root)
    finished = last_batch(spark, paths.positions)
    consume(messages, root, after=read_positions(spark, f"{paths.positions}/batch_id={finished}") if finished >= 0 else None)
    reached = last_batch(spark, paths.changes)
    if reached > finished:
        save_positions(spark, folded_positions(spark, paths.changes), f"{paths.positions}/batch_id={reached}")
    saved = read_batches(spark, paths.positions, POSITION_SCHEMA).select("batch_id").distinct()
    earlier = saved.where(F.col("batch_id") < reached).agg(F.max("batch_id")).first()[0]
    return -1 if earlier is None else earlier
