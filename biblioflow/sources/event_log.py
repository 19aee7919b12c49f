"""The loan and return topic.

A Kafka topic, or a folder of Parquet files.  Either is read in one layout,
``partition, seq, msg_key, payload, logged_at``, where ``seq`` is the
position within the partition.  Publishing writes ``key`` (the ISBN) and
``value`` (UTF-8 JSON), partitioned by key and in order within a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Name of the loan and return topic.
TOPIC = "bibliotheque_prets_retours"


def as_log(messages: DataFrame) -> DataFrame:
    """Messages in the layout of the log, from the columns of a Kafka source or of an archived log.

    An archived log without partitions is one partition, numbered 0.
    """
    if "offset" in messages.columns:
        return messages.select(
            "partition",
            F.col("offset").alias("seq"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("payload"),
            F.col("timestamp").alias("logged_at"),
        )
    if "partition" in messages.columns:
        return messages
    return messages.select(F.lit(0).alias("partition"), "*")


def after_positions(log: DataFrame, positions: dict[int, int]) -> DataFrame:
    """Messages of ``log`` that come after the given position of their partition; all of a partition not named."""
    if not positions:
        return log
    # One entry per topic partition.
    reached = F.create_map(*(F.lit(number) for pair in positions.items() for number in pair))
    return log.where(F.col("seq") > F.coalesce(F.try_element_at(reached, F.col("partition")), F.lit(-1)))


def read_kafka_stream(spark: SparkSession, servers: str, topic: str = TOPIC) -> DataFrame:
    """Subscribe to the topic from its earliest offset, in the layout of the log."""
    return as_log(
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )


def scan_messages(log: DataFrame) -> DataFrame:
    """Logged messages as keyed text rows: ``seq, key, value, logged_at``; nothing parsed or dropped."""
    return log.select("seq", F.col("msg_key").alias("key"), F.col("payload").alias("value"), "logged_at")


def publish(events: DataFrame, path: str, order: str) -> None:
    """Publish ``key, value`` rows under ``path``, replacing what was there.

    Rows are dealt out by ranges of key and ``order`` and sorted so, as a
    keyed topic delivers them: one key's events follow each other over
    consecutive files, however many there are.
    """
    (
        events.select("key", "value", order)
        .repartitionByRange("key", order)
        .sortWithinPartitions("key", order)
        .write.mode("overwrite")
        .parquet(path)
    )


def publish_kafka(events: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Publish ``key, value`` rows, and their ``headers`` if any, to a Kafka topic (needs the Kafka connector)."""
    headers = [name for name in events.columns if name == "headers"]
    (
        events.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), *headers)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
