"""Stock snapshot documents: parsing, unreadable documents, export round trip."""

import json
import os

from biblioflow.sources import stock_json
from tests.conftest import rows
from tests.reference import parse_object

DOCS = [
    ("s/a.json", json.dumps({"111": {"stock_initial": 3, "stock_actuel": 1}, " 222": {"stock_initial": 2, "stock_actuel": -1, "maj": "x"}}, indent=4)),
    ("s/b.json", '{"333": {"stock_actuel": null}, "444": {"stock_initial": 2.0, "stock_actuel": "4"}, "555": 7}'),
    ("s/c.json", '{"666": {"stock_initial": 1, "stock_actuel": 1}, "777": {"stock_in'),
    ("s/d.json", '{"888": {"stock_initial": 1, "stock_actuel": 1}, "888": {"stock_initial": 2, "stock_actuel": 2}}'),
    ("s/e.json", '{"111": {"stock_initial": 9, "stock_actuel": 9}}'),
]


def test_snapshot_rows_and_unreadable_documents(spark):
    docs = spark.createDataFrame(DOCS, "path string, body string")
    got = rows(stock_json.snapshot_rows(docs))
    expected = []
    for path, body in DOCS:
        obj = parse_object(body)
        if obj is None:
            continue
        for isbn, entry in obj.items():
            entry = entry if isinstance(entry, dict) else {}

            def integer(v):
                return v if isinstance(v, int) and not isinstance(v, bool) else None

            expected.append((path, isbn, integer(entry.get("stock_initial")), integer(entry.get("stock_actuel"))))
    assert got == sorted(expected, key=repr)
    assert rows(stock_json.unreadable_documents(docs)) == [("s/c.json",), ("s/d.json",)]
    entries = {r.isbn: (r.stock_initial, r.stock_actuel) for r in stock_json.snapshot_entries(stock_json.snapshot_rows(docs)).collect()}
    assert entries["111"] == (9, 9)  # the greatest path wins


def test_export_round_trip_keeps_keys_and_nulls(spark, scratch):
    # Made-up keys with padding, accents and quotes.
    stock = spark.createDataFrame(
        [(" 978 ", 1, None), ("é\"x", None, 4), ("0001", 0, -2)] + [(f"k{i}", i, i) for i in range(50)],
        "isbn string, stock_initial bigint, stock_actuel bigint",
    )
    for shards in (1, 7):
        path = os.path.join(scratch, f"snap{shards}")
        stock_json.write_snapshot(stock, path, shards)
        files = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".txt")]
        assert len(files) == shards
        back = stock_json.snapshot_rows(stock_json.read_snapshot_files(spark, path))
        assert rows(back, ["isbn", "stock_initial", "stock_actuel"]) == rows(stock)
        assert back.groupBy("isbn").count().where("count > 1").count() == 0
    one = [f for d, _, fs in os.walk(os.path.join(scratch, "snap1")) for f in fs if f.endswith(".txt")]
    with open(os.path.join(scratch, "snap1", one[0]), encoding="utf-8") as fh:
        document = json.load(fh)
    assert document["é\"x"] == {"stock_initial": None, "stock_actuel": 4}
