"""The archive without names, and the history of catalogue changes."""

import datetime as dt
import json
import os

from biblioflow.operators.catalogue_changes import changed_books, record_changes
from biblioflow.operators.events import decode_events
from biblioflow.streaming import archive
from tests.conftest import rows


def test_archive_takes_each_message_once(spark, scratch):
    schema = "seq bigint, msg_key string, payload string, logged_at timestamp"
    for part in range(2):
        # Made-up messages, one reader.
        messages = [(part * 5 + i, "k", '{"isbn": "A", "login": "anna"}', dt.datetime(2026, 1, 5)) for i in range(5)]
        spark.createDataFrame(messages, schema).write.mode("append").parquet(f"{scratch}/topic")
        for _ in range(2):
            kept = archive.archive_topic(spark.readStream.schema(schema).parquet(f"{scratch}/topic"), f"{scratch}/archive", "s")
        assert sorted(r.seq for r in kept.collect()) == list(range(part * 5 + 5))
    assert kept.select("reader").distinct().count() == 1


def test_catalogue_changes_are_recorded_once(spark, scratch):
    day = dt.date(2020, 1, 1)
    schema = "isbn string, titre string, auteur string, categorie string, date_publication date, stock_initial bigint"
    previous = [("A", "t", None, "c", day, 3), ("B", "t", "a", "c", day, 1), ("C", "t", "a", None, None, None), (None, "x", None, None, None, 1)]
    new = [("A", "T", None, "c", None, 3), ("C", "t", "a", None, None, None), ("D", None, None, None, None, None), (None, "y", None, None, None, 2)]
    changes = changed_books(spark.createDataFrame(previous, schema), spark.createDataFrame(new, schema))
    expected = [("A", "changed", ["titre", "date_publication"], 3, 3), ("B", "removed", [], 1, None), ("D", "added", [], None, None)]
    for landing in ("one", "two", "two"):
        assert rows(record_changes(changes, f"{scratch}/history", landing)) == expected
    assert spark.read.parquet(f"{scratch}/history").count() == 6
