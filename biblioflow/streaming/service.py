"""The lending service as streams: one topic fed by posts and requests, and the stock that follows from it.

Accepted posts and requests are published by a single query into one topic.
Its file sink commits each micro-batch once, and readers see committed
messages only, so a restart neither publishes nor applies an event twice.

A message has the columns of a Kafka one: ``key`` (the ISBN), ``value``
(UTF-8 JSON) and ``headers``, which name the ``source`` (``post`` or
``request``) and the ``id`` there.  Within an ISBN events apply by their
time, then source, then id, however they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from biblioflow.operators.events import admit_requests, decode_events, events_as_json, intake
from biblioflow.streaming import stock_consumer
from biblioflow.streaming.runner import read_batches, run_available

MESSAGE_SCHEMA = "key BINARY, value BINARY, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
ORDER_SCHEMA = "STRUCT<at: TIMESTAMP, source: STRING, id: BIGINT>"
#: Time of one chunk of the stock fold: the events of an ISBN within it are folded in one task.
CHUNK_MICROS = 28 * 24 * 3600 * 1_000_000


def _message(source: str, id_column: str) -> list[Column]:
    header = lambda name, value: F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))
    headers = F.array(header("source", F.lit(source)), header("id", F.col(id_column)))
    return [F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), headers.alias("headers")]


def service_messages(posts: DataFrame, requests: DataFrame, books: DataFrame) -> DataFrame:
    """Messages of the accepted posts and requests, the latter judged against one fixed view of the ``books``."""
    posted = intake(posts).where("status = 'accepted'").select(*_message("post", "post_id"))
    asked = events_as_json(admit_requests(requests, books).where("status = 'accepted'")).select(*_message("request", "request_id"))
    return posted.unionByName(asked)


def topic_events(messages: DataFrame) -> DataFrame:
    """Usable events of the topic, with their order as ``seq``."""
    header = lambda name: F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"].cast("string")
    sent = F.struct(header("source").alias("source"), header("id").cast("bigint").alias("id"))
    rows = messages.select(sent.alias("seq"), F.col("value").cast("string").alias("payload"), F.lit(None).cast("timestamp").alias("logged_at"))
    order = F.struct(F.col("timestamp").alias("at"), "seq.source", "seq.id")
    chunk = F.floor(F.coalesce(F.unix_micros("timestamp"), F.lit(0)) / F.lit(CHUNK_MICROS)).cast("bigint")
    return decode_events(rows).select(
        "isbn", F.lit(0).alias("partition"), order.alias("seq"), "action", "quantite", chunk.alias("chunk")
    )


def publish_service(posts: DataFrame, requests: DataFrame, books: DataFrame, root: str) -> None:
    """Publish what is accepted of the available posts and requests to ``root/topic``."""
    writer = service_messages(posts, requests, books).writeStream.format("parquet").option("path", f"{root}/topic")
    run_available(writer.option("checkpointLocation", f"{root}/checkpoints/topic").trigger(availableNow=True).start())


def follow_topic(messages: DataFrame, root: str) -> None:
    """Apply the available messages of the topic to the consumer under ``root``."""
    paths = stock_consumer.ConsumerPaths(root)
    writer = messages.writeStream.foreachBatch(stock_consumer.chunk_folder(paths, topic_events))
    run_available(writer.option("checkpointLocation", paths.stock_checkpoint).trigger(availableNow=True).start())


def service_stock(spark: SparkSession, root: str, seed: DataFrame) -> DataFrame:
    """Current stock of every ISBN that is a seed key or has a published event, with its numbers of posts and requests."""
    paths = stock_consumer.ConsumerPaths(root)
    schema = stock_consumer.EVENT_SCHEMA.replace("seq BIGINT", f"seq {ORDER_SCHEMA}")
    sources = read_batches(spark, paths.events, schema).groupBy("isbn").agg(
        F.count_if(F.col("seq.source") == "post").alias("n_posts"), F.count_if(F.col("seq.source") == "request").alias("n_requests")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    current = stock_consumer.current_stock(spark, paths.changes, seed)
    return current.join(sources, "isbn", "left").select("isbn", "stock_initial", "stock_actuel", count("n_posts"), count("n_requests"))
