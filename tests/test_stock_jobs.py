"""Stock jobs over the stored tables against plain-Python statements of the rules."""


import os

import pytest

from biblioflow.plans import book_jobs, stock_jobs
from biblioflow.sources.tables import read_table
from tests.conftest import rows
from tests.reference import decode, fold, parse_object


def _reference(spark, data_dir):
    """Snapshot entries and decoded events computed in plain Python."""
    snapshot = {}
    for r in sorted(read_table(spark, data_dir, "stock_shards").collect(), key=lambda r: r.path):
        obj = parse_object(r.body)
        if obj is None:
            continue
        for isbn, entry in obj.items():
            entry = entry if isinstance(entry, dict) else {}

            def integer(v):
                return v if isinstance(v, int) and not isinstance(v, bool) else None

            snapshot[isbn] = (integer(entry.get("stock_initial")), integer(entry.get("stock_actuel")))
    events = {}
    for r in read_table(spark, data_dir, "lending_events").collect():
        d = decode(r.payload)
        if d is not None:
            events.setdefault(d[0], []).append((r.seq, d[1], d[3]))
    return snapshot, events


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_replays_equal_the_sequential_fold(spark, tables):
    sf001 = tables
    snapshot, events = _reference(spark, sf001)
    ledger, closing, hits = {}, {}, set()
    for isbn in set(snapshot) | set(events):
        initial, actual = snapshot.get(isbn, (0, 0))
        history = sorted(events.get(isbn, []))
        start = actual if actual is not None else 0
        after = fold(start, [(a, q) for _, a, q in history])
        before = start
        for (seq, action, q), s in zip(history, after):
            ledger[seq] = (isbn, seq, action, q, s)
            if action == "pret" and before - q < 0:
                hits.add((isbn, seq, before, q, q - max(before, 0)))
            before = s
        closing[isbn] = (isbn, initial if isbn in snapshot else 0, after[-1] if history else actual)
    assert rows(stock_jobs.stock_ledger(spark, sf001)) == sorted(ledger.values(), key=repr)
    assert rows(stock_jobs.stock_batch_replay(spark, sf001)) == sorted(closing.values(), key=repr)
    assert rows(stock_jobs.floor_hit_loans(spark, sf001)) == sorted(hits, key=repr)
    assert rows(stock_jobs.stock_replay_incremental(spark, sf001)) == sorted(closing.values(), key=repr)
    assert rows(stock_jobs.stock_snapshot_export(spark, sf001)) == sorted(closing.values(), key=repr)
    assert rows(stock_jobs.stock_snapshot_export(spark, sf001, shards=1)) == sorted(closing.values(), key=repr)


def test_book_view_and_lookups(spark, tables):
    sf001 = tables
    snapshot, _ = _reference(spark, sf001)
    books = {r.isbn: r for r in book_jobs.books_with_stock(spark, sf001).collect()}
    for isbn, book in books.items():
        expected = snapshot.get(isbn, (None, None))[1] if isbn is not None else None
        assert book.stock_actuel == (expected if expected is not None else 0)
    requests = read_table(spark, sf001, "loan_requests").collect()
    stock_hits = {r.request_id: (r.isbn, r.stock_initial, r.stock_actuel) for r in book_jobs.stock_lookup(spark, sf001).collect()}
    assert stock_hits == {r.request_id: (r.isbn, *snapshot[r.isbn]) for r in requests if r.isbn in snapshot}
    book_hits = {r.request_id: r.isbn for r in book_jobs.book_lookup(spark, sf001).collect()}
    assert book_hits == {r.request_id: r.isbn for r in requests if r.isbn is not None and r.isbn in books}
    availability = {r.isbn: r for r in book_jobs.book_availability(spark, sf001).collect()}
    for isbn, a in availability.items():
        assert a.disponible == (books[isbn].stock_actuel > 0)
        assert a.titre == (books[isbn].titre or "Titre inconnu")


def test_reconciliation_counts(spark, tables):
    sf001 = tables
    snapshot, events = _reference(spark, sf001)
    from biblioflow.plans import inputs

    catalogue = {}
    for r in inputs.catalogue(spark, sf001).collect():
        if r.isbn is not None:
            catalogue[r.isbn] = catalogue.get(r.isbn, 0) + 1
    keys = set(catalogue) | set(snapshot) | set(events)
    expected = [(k, k in catalogue, catalogue.get(k, 0), k in snapshot, len(events.get(k, []))) for k in keys]
    assert rows(stock_jobs.stock_catalogue_reconciliation(spark, sf001)) == sorted(expected, key=repr)


def test_intake_and_admission_over_stored_tables(spark, tables):
    from biblioflow.operators.events import admit_requests, intake
    from biblioflow.plans import inputs
    from tests.reference import WHITESPACE, post_status

    posts = read_table(spark, tables, "event_posts")
    got = {r.post_id: (r.status, list(r.fields)) for r in intake(posts).collect()}
    assert got == {r.post_id: post_status(r.body) for r in posts.collect()}
    books = {r.isbn: r.stock_actuel for r in inputs.books(spark, tables).collect() if r.isbn is not None}
    requests = read_table(spark, tables, "loan_requests")
    decided = {r.request_id: (r.status, r.isbn) for r in admit_requests(requests, inputs.books(spark, tables)).collect()}
    for r in requests.collect():
        if r.kind == "emprunter":
            key = r.isbn
            expected = ("unknown_isbn", None) if key not in books else (("out_of_stock", None) if books[key] <= 0 else ("accepted", key))
        else:
            key = r.isbn.strip(WHITESPACE) if r.isbn is not None else None
            expected = ("accepted", key) if key and key in books else ("unknown_isbn", None)
        assert decided[r.request_id] == expected, r


def test_domain_reports(spark, tables):
    snapshot, events = _reference(spark, tables)
    lent = {}
    for isbn, history in events.items():
        loans = [q for _, action, q in history if action == "pret"]
        if loans:
            lent[isbn] = (len(loans), sum(loans))
    ranked = sorted(lent.items(), key=lambda kv: (-kv[1][1], kv[0].encode("utf-8")))[:10]
    got = [(r.isbn, r.n_loans, r.copies_lent) for r in stock_jobs.most_borrowed_books(spark, tables).collect()]
    assert sorted(got) == sorted((isbn, n, q) for isbn, (n, q) in ranked)
    outcomes = book_jobs.request_outcomes_per_day(spark, tables)
    assert outcomes.agg({"n_requests": "sum"}).first()[0] == read_table(spark, tables, "loan_requests").count()


def test_late_event_report(spark, tables):
    import math

    log = read_table(spark, tables, "lending_events").collect()
    expected = set()
    for r in log:
        d = decode(r.payload)
        if d is None or d[4] is None:
            continue
        delay = (r.logged_at.replace(tzinfo=None) - d[4].replace(tzinfo=None)).total_seconds()
        if math.floor(delay) >= 3600:
            expected.add(r.seq)
    got = {r.seq for r in stock_jobs.late_event_report(spark, tables).collect()}
    assert got == expected and got
