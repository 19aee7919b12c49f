"""Raw scan of the loan and return topic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from biblioflow.sources.event_log import scan_messages


def start_topic_scan(log: DataFrame, root: str, available_now: bool = True):
    """Copy every message (``seq, key, value, logged_at``) to a Parquet sink under ``root/messages``.

    The file sink commits each micro-batch exactly once, and the checkpoint
    makes a restart resume after the last processed message.
    """
    writer = (
        scan_messages(log)
        .writeStream.format("parquet")
        .option("path", f"{root}/messages")
        .option("checkpointLocation", f"{root}/checkpoints/scan")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
