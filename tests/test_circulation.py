"""Circulation reports against plain-Python statements of their rules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from biblioflow.operators import circulation
from biblioflow.sources.tables import read_table
from tests.conftest import rows
from tests.reference import decode

PERIOD = dt.timedelta(days=28)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _events(spark, tables):
    """seq, isbn, action, login, quantite and time (UTC) of the usable events."""
    found = []
    for r in read_table(spark, tables, "lending_events").collect():
        event = decode(r.payload)
        if event is not None:
            isbn, action, login, quantity, at = event
            found.append((r.seq, isbn, action, login, quantity, at.replace(tzinfo=None) if at else r.logged_at))
    return found


def _overdue(events, now):
    pairs, expected = {}, []
    for seq, isbn, action, login, _, at in events:
        if login is not None:
            pairs.setdefault((isbn, login), []).append((at, seq, action))
    for (isbn, login), moves in pairs.items():
        following = None
        for at, seq, action in sorted(moves, reverse=True):
            if action == "retour":
                following = at
            elif action == "pret" and at + PERIOD < now and (following is None or following > at + PERIOD):
                expected.append((seq, isbn, login, at, at + PERIOD, following))
    return sorted(expected, key=repr)


def test_one_reader_with_many_loans_is_spread_over_slices(spark):
    start = dt.datetime(2026, 1, 1)
    # Made-up events of one reader: ties in time, returns on time, late and never.
    events = [(i, "A", "u", ["pret", "pret", "retour", "perdu"][i * i % 7 % 4], start + dt.timedelta(hours=i // 3 * 7)) for i in range(300)]
    events += [(1000, "A", "v", "pret", start), (1001, "A", None, "pret", start), (1002, "B", "u", "retour", start)]
    frame = spark.createDataFrame(events, "seq bigint, isbn string, login string, action string, at timestamp")
    now = start + dt.timedelta(days=90)
    expected = _overdue([(seq, isbn, action, login, 1, at) for seq, isbn, login, action, at in events], now)
    for seconds in (3600, 86400, 10**9):
        assert rows(circulation.overdue_loans(frame, F.lit(now), slice_seconds=seconds)) == expected


def test_refresh_keeps_copies_that_are_out(spark):
    books = spark.createDataFrame([("A", 7), ("B", None), ("C", 2), ("D", 4), (None, 9)], "isbn string, stock_initial bigint")
    saved = [("A", 5, 3), ("B", 1, None), ("D", None, 2), ("E", 3, 1)]
    snapshot = spark.createDataFrame(saved, "isbn string, stock_initial bigint, stock_actuel bigint")
    once = circulation.refreshed_stock(books, snapshot)
    assert rows(once) == [("A", 7, 5), ("B", 1, None), ("C", 2, 2), ("D", 4, 4), ("E", 3, 1)]
    assert rows(circulation.refreshed_stock(books, once)) == rows(once)


def test_a_time_without_a_date_is_unreadable(spark):
    from biblioflow.functions import utc_timestamp_from_text

    texts = ["12:30:00", "T12:30:00", "2026-01-05", "2026-01-05T12:30:00", "2026", None, ""]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select("t", utc_timestamp_from_text(F.col("t")).alias("at"))
    assert {r.t for r in frame.where("at is not null").collect()} == {"2026-01-05", "2026-01-05T12:30:00"}
