"""Event intake and request admission as streams.

Both judge each incoming row on its own (no state), record every decision
and publish the accepted events keyed by ISBN, in arrival-id order within
a key.  Each micro-batch writes ``decisions/batch_id=N`` and
``published/batch_id=N``, replacing them if the batch is retried, and the
checkpoint makes a restart resume after the last committed batch: no post
or request is published twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from biblioflow.operators.events import admit_requests, events_as_json, intake
from biblioflow.sources.event_log import publish


def _decisions_and_events(root: str, decide: Callable[[DataFrame], DataFrame], to_events: Callable[[DataFrame], DataFrame], order: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        received = batch.persist(StorageLevel.MEMORY_AND_DISK)
        decided = decide(received).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            decided.write.mode("overwrite").parquet(f"{root}/decisions/batch_id={batch_id}")
            publish(to_events(decided.where("status = 'accepted'")), f"{root}/published/batch_id={batch_id}", order)
        finally:
            decided.unpersist()
            received.unpersist()

    return write


def _start(stream: DataFrame, write, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_event_intake(posts: DataFrame, root: str, available_now: bool = True):
    """Validate, stamp and publish posted bodies (``post_id, received_at, body``) as a stream."""
    write = _decisions_and_events(root, intake, lambda accepted: accepted, "post_id")
    return _start(posts, write, f"{root}/checkpoints/intake", available_now)


def start_request_admission(requests: DataFrame, books: DataFrame, root: str, available_now: bool = True):
    """Judge borrow and return requests against a fixed book view and publish accepted events.

    Each micro-batch is joined to the books on its own, so a book that many
    requests name is split off and its requests stay where they are.
    """
    write = _decisions_and_events(root, lambda batch: admit_requests(batch, books), events_as_json, "request_id")
    return _start(requests, write, f"{root}/checkpoints/requests", available_now)
