"""Archive of the topic without the names of its readers.

Messages are appended as they arrive; the file sink keeps each once.  The
login is taken out of the payload and replaced by a keyed digest, so loans
of one reader stay together but name nobody without the secret.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.config import stored_once
from biblioflow.functions import field, parse_object, string_or_null
from biblioflow.streaming.runner import read_stored, run_available

ARCHIVE_SCHEMA = "seq BIGINT, key STRING, value STRING, reader STRING, logged_at TIMESTAMP"


def kept_secret(spark: SparkSession, path: str) -> str:
    """The secret stored at ``path``, drawn at random on first use.  Keep this folder away from the archive's readers."""
    drawn = spark.createDataFrame([(secrets.token_hex(32),)], "secret string")
    return stored_once(drawn, path).first()["secret"]


def without_names(messages: DataFrame, secret: str) -> DataFrame:
    """Every message with its payload's ``login`` taken out, and a pseudonym of it as ``reader``.

    A payload that is not one JSON object without repeated keys may hide a
    login anywhere, so its ``value`` is NULL.
    """
    body = F.col("_v")
    fields = F.map_filter(F.try_variant_get(body, "$", "map<string,variant>"), lambda name, _: name != "login")
    login = string_or_null(field(body, "login"))
    return messages.withColumn("_v", parse_object(F.col("payload"))).select(
        "seq",
        F.col("msg_key").alias("key"),
        F.to_json(fields).alias("value"),
        F.sha2(F.concat(F.lit(f"{secret}:"), login), 256).alias("reader"),
        "logged_at",
    )


def archive_topic(messages: DataFrame, root: str, secret: str) -> DataFrame:
    """Append the available messages to ``root/messages`` and return the whole archive."""
    writer = without_names(messages, secret).writeStream.format("parquet").option("path", f"{root}/messages")
    run_available(writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    return read_stored(messages.sparkSession, f"{root}/messages", ARCHIVE_SCHEMA)
