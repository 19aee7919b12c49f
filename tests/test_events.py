"""Decoding, rejection, post validation and request admission against the plain-Python rules."""

import datetime as dt
import json


from biblioflow.operators import events
from tests.reference import decode, post_status, reason

# Made-up log payloads covering the dirty shapes of the topic.
PAYLOADS = [
    '{"isbn": "A", "action": "pret", "login": "u", "quantite": 2, "timestamp": "2026-01-05T00:05:00"}',
    '{"isbn": "A", "action": "retour", "timestamp": "2026-01-05T00:05:00.123456"}',
    '{"isbn": " A ", "action": "PRET"}',
    '{"isbn": "", "action": "prêt", "quantite": "2.7"}',
    '{"isbn": 5, "action": "pret"}',
    '{"isbn": null, "action": "pret"}',
    '{"action": "pret"}',
    '{"isbn": "A", "isbn": "B", "action": "pret"}',
    '{"isbn": "A", "action": "pret"',
    "null", "[]", "{}", "", None,
    '{"isbn": "A", "action": 7, "login": " ", "quantite": 1e2, "note": "x"}',
    '{"isbn": "A", "action": "retour", "quantite": {}, "timestamp": 17}',
]


def _log(spark):
    data = [(i, p, dt.datetime(2026, 1, 5)) for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(data, "seq bigint, payload string, logged_at timestamp")


def test_decode_matches_reference(spark):
    got = {r.seq: (r.isbn, r.action, r.login, r.quantite, r.timestamp) for r in events.decode_events(_log(spark)).collect()}
    expected = {}
    for i, p in enumerate(PAYLOADS):
        d = decode(p)
        if d is not None:
            ts = d[4].replace(tzinfo=None) if d[4] else None
            expected[i] = (d[0], d[1], d[2], d[3], ts)
    assert got == expected
    assert got[3][3] == 1 and got[0][3] == 2 and got[14][3] == 100


def test_rejections_match_reference(spark):
    got = {r.seq: r.reason for r in events.rejected_events(_log(spark)).collect()}
    expected = {i: reason(p) for i, p in enumerate(PAYLOADS) if reason(p) is not None}
    assert got == expected
    assert set(got.values()) == {"malformed", "bad_isbn", "unknown_action"}


# Made-up bodies posted to the intake.
BODIES = [
    None, "", "{}", "{bad", "null", "[]", "0", "false", '""', "[1]",
    '{"isbn": ""}',
    '{"isbn": "A", "action": null, "login": 0}',
    '{"isbn": 7, "action": "pret", "login": "u"}',
    '{"isbn": "A", "action": "perdu", "login": " ", "note": 1}',
    '{"isbn": "A", "action": "pret", "login": "u", "login": "v"}',
    '{"isbn": "A", "action": [], "login": {}}',
    '{"isbn": "A", "action": 0.0, "login": false}',
    '{"isbn": ["A"], "action": "pret", "login": "u"}',
    '{"isbn": "A ", "action": "pret", "login": "u", "timestamp": "2020-01-01T00:00:00", "extra": {"k": [1, 2]}}',
]


def test_post_validation_matches_reference(spark):
    at = dt.datetime(2026, 3, 1, 12, 30, 15, 250)
    posts = spark.createDataFrame([(i, at, b) for i, b in enumerate(BODIES)], "post_id bigint, received_at timestamp, body string")
    got = {r.post_id: r for r in events.intake(posts).collect()}
    for i, body in enumerate(BODIES):
        status, fields = post_status(body)
        assert (got[i].status, got[i].fields) == (status, fields), (i, body)
        if status == "accepted":
            value = json.loads(got[i].value)
            original = json.loads(body)
            original["timestamp"] = "2026-03-01T12:30:15.000250"
            assert value == original
            assert got[i].key == original["isbn"]
        else:
            assert got[i].key is None and got[i].value is None
    assert {r.status for r in got.values()} == {"no_data", "missing_fields", "empty_fields", "bad_isbn", "accepted"}


def test_admission_rules(spark):
    # Made-up book view and requests.
    books = spark.createDataFrame(
        [("A", 1), ("B", 0), ("C", -2)], "isbn string, stock_actuel bigint"
    )
    at = dt.datetime(2026, 2, 1, 8, 0, 0)
    reqs = spark.createDataFrame(
        [
            (1, at, "emprunter", "A", None), (2, at, "emprunter", "A", "lecteur"),
            (3, at, "emprunter", "B", None), (4, at, "emprunter", "C", None),
            (5, at, "emprunter", " A", None), (6, at, "emprunter", None, None),
            (7, at, "retourner", "\tB ", None), (8, at, "retourner", "  ", None),
            (9, at, "retourner", None, None), (10, at, "retourner", "Z", None),
        ],
        "request_id bigint, requested_at timestamp, kind string, isbn string, login string",
    )
    got = {r.request_id: (r.status, r.isbn, r.action, r.login, r.quantite) for r in events.admit_requests(reqs, books).collect()}
    assert got == {
        1: ("accepted", "A", "pret", "user1", 1),
        2: ("accepted", "A", "pret", "lecteur", 1),
        3: ("out_of_stock", None, None, None, None),
        4: ("out_of_stock", None, None, None, None),
        5: ("unknown_isbn", None, None, None, None),
        6: ("unknown_isbn", None, None, None, None),
        7: ("accepted", "B", "retour", "user1", 1),
        8: ("unknown_isbn", None, None, None, None),
        9: ("unknown_isbn", None, None, None, None),
        10: ("unknown_isbn", None, None, None, None),
    }


def test_decode_over_the_stored_log_matches_reference(spark, sf01):
    from biblioflow.sources.tables import read_table

    log = read_table(spark, sf01, "lending_events")
    payloads = {r.seq: r.payload for r in log.select("seq", "payload").collect()}
    got = {r.seq: (r.isbn, r.action, r.login, r.quantite) for r in events.decode_events(log).collect()}
    expected = {s: decode(p)[:4] for s, p in payloads.items() if decode(p) is not None}
    assert got == expected
    rejected = {r.seq: r.reason for r in events.rejected_events(log).collect()}
    assert rejected == {s: reason(p) for s, p in payloads.items() if reason(p) is not None}
