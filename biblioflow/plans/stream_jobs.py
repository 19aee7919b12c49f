"""Stream jobs over the stored tables, each run to the end of its input.

A job keeps its progress and what it wrote in a folder of its own under the
session's shared folder.  Called again for the same tables, it goes on
where it stopped; the stored tables are read as file streams from their
earliest file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.config import broadcast_if_small, job_dir, stored_once, stream_dir
from biblioflow.plans import inputs
from biblioflow.sources import stock_json
from biblioflow.sources.tables import read_table, read_table_stream
from biblioflow.streaming import archive, service, stock_consumer
from biblioflow.streaming.intake import start_event_intake, start_request_admission
from biblioflow.streaming.runner import read_batches, read_stored, run_available
from biblioflow.streaming.scan import start_topic_scan

DECISION_SCHEMA_POSTS = "post_id BIGINT, status STRING, fields ARRAY<STRING>, key STRING, value STRING"
DECISION_SCHEMA_REQUESTS = (
    "request_id BIGINT, status STRING, isbn STRING, action STRING, login STRING, quantite BIGINT, timestamp TIMESTAMP"
)


def job_root(spark: SparkSession, data_dir: str, job: str, *tables: str) -> str:
    """Where ``job`` keeps its progress over the named tables."""
    return stream_dir(spark, job, *(read_table(spark, data_dir, name) for name in tables))


def event_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topic from the earliest message and keep every message as a keyed text row."""
    root = job_root(spark, data_dir, "event_stream_scan", "lending_events")
    run_available(start_topic_scan(read_table_stream(spark, data_dir, "lending_events"), root))
    return read_stored(spark, f"{root}/messages", "seq BIGINT, key STRING, value STRING, logged_at TIMESTAMP")


def event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every message of the topic with its reader's login replaced by a pseudonym."""
    secret = archive.kept_secret(spark, job_dir(spark, data_dir, "event_archive_secret"))
    root = job_root(spark, data_dir, "event_archive", "lending_events")
    return archive.archive_topic(read_table_stream(spark, data_dir, "lending_events"), root, secret)


def event_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, stamp and publish posted events; returns the decision on every post."""
    root = job_root(spark, data_dir, "event_intake", "event_posts")
    run_available(start_event_intake(read_table_stream(spark, data_dir, "event_posts"), root))
    return read_batches(spark, f"{root}/decisions", DECISION_SCHEMA_POSTS).drop("batch_id")


def _fixed_books(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The book view that a request stream judges by, the same after a restart."""
    return broadcast_if_small(stored_once(inputs.books(spark, data_dir), f"{root}/books"))


def loan_return_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit borrow and return requests against the fixed book view and publish accepted events."""
    root = job_root(spark, data_dir, "loan_return_requests", "loan_requests", "holdings", "stock_shards")
    books = _fixed_books(spark, data_dir, root)
    run_available(start_request_admission(read_table_stream(spark, data_dir, "loan_requests"), books, root))
    return read_batches(spark, f"{root}/decisions", DECISION_SCHEMA_REQUESTS).drop("batch_id")


def service_events_to_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lending service: publish accepted posts and requests to one topic and keep the stock from it."""
    root = job_root(spark, data_dir, "service_events_to_stock", "event_posts", "loan_requests", "holdings", "stock_shards")
    posts, requests = (read_table_stream(spark, data_dir, name) for name in ("event_posts", "loan_requests"))
    service.publish_service(posts, requests, _fixed_books(spark, data_dir, root), root)
    topic = spark.readStream.schema(service.MESSAGE_SCHEMA).parquet(f"{root}/topic")
    service.follow_topic(topic, f"{root}/consumer")
    return service.service_stock(spark, f"{root}/consumer", store_seed(spark, data_dir, root))


def store_seed(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The saved snapshot (one entry per ISBN) as it was when the consumer under ``root`` first started."""
    return stored_once(inputs.snapshot(spark, data_dir), f"{root}/seed")


def _consume_log(spark: SparkSession, data_dir: str, job: str, quarantine: bool = True) -> tuple[str, DataFrame]:
    root = job_root(spark, data_dir, job, "lending_events", "stock_shards")
    seed = store_seed(spark, data_dir, root)
    stream = read_table_stream(spark, data_dir, "lending_events")
    stock_consumer.consume(stream, root, quarantine=quarantine)
    return root, seed


def stock_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming stock of the ISBNs touched by events, with the number of events applied."""
    root, seed = _consume_log(spark, data_dir, "stock_updates_stream", quarantine=False)
    latest = stock_consumer.latest_changes(spark, stock_consumer.ConsumerPaths(root).changes, seed)
    return latest.select("isbn", "stock_initial", "stock_actuel", "n_events")


def stock_stream_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer over the whole topic and return the current stock."""
    root, seed = _consume_log(spark, data_dir, "stock_stream_consumer")
    paths = stock_consumer.ConsumerPaths(root)
    return stock_consumer.current_stock(spark, paths.changes, seed)


def read_compacted(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The documents of a compacted snapshot, one row per ISBN."""
    return stock_json.snapshot_entries(stock_json.snapshot_rows(stock_json.read_snapshot_files(spark, f"{snapshot_dir}/documents")))


def compact_snapshot(spark: SparkSession, consumer_root: str, seed: DataFrame, out: str) -> DataFrame:
    """Fold a consumer's persisted changes into new snapshot documents under ``out``.

    The old documents are left as they are.  ``out/position`` records the
    position folded in, per topic partition.  Returns the new documents
    read back, one row per ISBN.
    """
    paths = stock_consumer.ConsumerPaths(consumer_root)
    current = stock_consumer.current_stock(spark, paths.changes, seed)
    stored = f"{out}/stock"
    current.write.mode("overwrite").parquet(stored)
    stock = spark.read.parquet(stored)
    stock_json.write_snapshot(stock, f"{out}/documents", stock_json.shards_for(stock.count()))
    stock_consumer.save_positions(spark, stock_consumer.folded_positions(spark, paths.changes), f"{out}/position")
    return read_compacted(spark, out)


def stock_snapshot_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer over the topic, then compact its changes into a fresh snapshot."""
    root, seed = _consume_log(spark, data_dir, "stock_snapshot_compaction")
    return compact_snapshot(spark, root, seed, f"{root}/compacted")


def stock_after_handover(messages: DataFrame, snapshot_dir: str, root: str) -> DataFrame:
    """Stock kept by a new consumer that takes over from a compacted snapshot.

    ``messages`` is the whole topic; only those beyond the position saved
    with the snapshot are applied, ``n_new_events`` of them per ISBN.  Once
    started, the consumer keeps its progress under ``root`` and resumes
    from there.  The snapshot is only read.
    """
    spark = messages.sparkSession
    seed = stored_once(read_compacted(spark, snapshot_dir), f"{root}/seed")
    stock_consumer.consume(messages, root, after=stock_consumer.read_positions(spark, f"{snapshot_dir}/position"))
    current = stock_consumer.current_stock(spark, stock_consumer.ConsumerPaths(root).changes, seed)
    applied = stock_consumer.applied_events(spark, root).select("isbn", "n_new")
    return current.join(applied, "isbn", "left").select(
        "isbn", "stock_initial", "stock_actuel", F.coalesce("n_new", F.lit(0)).alias("n_new_events")
    )


def partitioned_topic_stock(messages: DataFrame, snapshot: DataFrame, root: str) -> DataFrame:
    """Bring the stock up to the end of a partitioned topic and say where each ISBN's last event stands.

    ``messages`` has the columns of a Kafka source, all messages of an ISBN
    in one partition.  Each call goes on from the positions that the one
    before saved; ``n_resumed`` counts the events of the last call that
    found any.
    """
    spark = messages.sparkSession
    seed = stored_once(snapshot, f"{root}/seed")
    began = stock_consumer.resume_consumer(messages, root)
    current = stock_consumer.current_stock(spark, stock_consumer.ConsumerPaths(root).changes, seed)
    return current.join(stock_consumer.applied_events(spark, root, began), "isbn", "left").select(
        "isbn", "stock_initial", "stock_actuel", "partition", "last_offset", F.coalesce("n_new", F.lit(0)).alias("n_resumed")
    )
