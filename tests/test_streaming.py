"""Streams: the stock consumer across micro-batches and restarts, intake exactly once."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from biblioflow.streaming import stock_consumer
from biblioflow.streaming.intake import start_event_intake
from biblioflow.streaming.runner import read_batches, run_available
from tests.conftest import rows

LOG_SCHEMA = "seq bigint, payload string, logged_at timestamp"


def _payload(isbn, action, q=None):
    body = {"isbn": isbn, "action": action, "login": "u"}
    if q is not None:
        body["quantite"] = q
    return json.dumps(body)


def _log_rows():
    # Made-up topic: a popular ISBN, unknown actions, broken messages and repeated deliveries.
    at = dt.datetime(2026, 1, 5)
    out = []
    seq = 0
    for i in range(120):
        isbn = "HOT" if i % 3 else f"B{i % 7}"
        action = ["pret", "retour", "pret", "PRET", "perdu"][i % 5]
        out.append((seq, _payload(isbn, action, (i % 4) or "2"), at))
        seq += 1
        if i % 17 == 0:
            out.append((seq, out[-1][1], at))
            seq += 1
    out += [(seq, "{bad", at), (seq + 1, None, at), (seq + 2, '{"isbn": 5, "action": "pret"}', at)]
    return out


def _write_parts(spark, log, folder, parts):
    """The log as ``parts`` files by ascending seq, each with a later modification time."""
    os.makedirs(folder)
    n = len(log)
    for k in range(parts):
        chunk = log[k * n // parts:(k + 1) * n // parts]
        spark.createDataFrame(chunk, LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"tmp{k}"))
        src = os.path.join(folder, f"tmp{k}")
        part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.rename(os.path.join(src, part), os.path.join(folder, f"part-{k:03d}.parquet"))
        os.utime(os.path.join(folder, f"part-{k:03d}.parquet"), (1_700_000_000 + k, 1_700_000_000 + k))


def _seed(spark):
    return spark.createDataFrame(
        [("HOT", 5, 2), ("B0", 1, None), ("B3", None, 4), ("ONLY_SEED", 2, 2)],
        "isbn string, stock_initial bigint, stock_actuel bigint",
    )


def test_micro_batch_boundaries_do_not_matter(spark, scratch):
    log = _log_rows()
    seed = _seed(spark)
    schema = spark.createDataFrame([], LOG_SCHEMA).schema
    results = []
    for parts in (1, 4):
        topic = os.path.join(scratch, f"topic{parts}")
        _write_parts(spark, log, topic, parts)
        root = os.path.join(scratch, f"run{parts}")
        stock_consumer.consume(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(topic), root)
        results.append(rows(stock_consumer.current_stock(spark, stock_consumer.ConsumerPaths(root).changes, seed)))
    assert results[0] == results[1]


def test_intake_publishes_each_post_once(spark, scratch):
    at = dt.datetime(2026, 1, 5, 8, 0, 0)
    # Made-up posts: two per ISBN key, and broken bodies.
    posts = [(i, at + dt.timedelta(seconds=i), json.dumps({"isbn": f"K{i % 3}", "action": "pret", "login": "u"})) for i in range(12)]
    posts += [(100, at, "{bad"), (101, at, None)]
    folder = os.path.join(scratch, "posts")
    os.makedirs(folder)
    for k, chunk in enumerate((posts[:7], posts[7:])):
        spark.createDataFrame(chunk, "post_id bigint, received_at timestamp, body string").coalesce(1).write.parquet(
            os.path.join(folder, f"p{k}")
        )
    schema = spark.createDataFrame([], "post_id bigint, received_at timestamp, body string").schema
    root = os.path.join(scratch, "intake")
    for _ in range(2):  # a restart after finishing publishes nothing again
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
        run_available(start_event_intake(stream, root))
    published = spark.read.parquet(os.path.join(root, "published"))
    assert published.count() == 12
    assert published.select("post_id").distinct().count() == 12
    decisions = read_batches(spark, os.path.join(root, "decisions"), "post_id BIGINT, status STRING, fields ARRAY<STRING>, key STRING, value STRING")
    assert decisions.count() == 14
    assert {r.status for r in decisions.collect()} == {"accepted", "no_data"}
    value = json.loads(published.where(F.col("post_id") == 3).first().value)
    assert value["timestamp"] == "2026-01-05T08:00:03"


def _broker_messages(log, partitions=3):
    """The made-up topic as a broker delivers it: keyed messages with an offset in each partition."""
    ends, out = [0] * partitions, []
    for _, payload, at in log:
        event = json.loads(payload) if payload and payload != "{bad" else {}
        key = event["isbn"].encode() if isinstance(event.get("isbn"), str) else None
        partition = key[-1] % partitions if key else 0
        out.append((key, payload.encode() if payload else None, "lending", partition, ends[partition], at))
        ends[partition] += 1
    return out


BROKER_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def _documents(spark, snapshot):
    from biblioflow.sources.stock_json import read_snapshot_files

    return read_snapshot_files(spark, f"{snapshot}/documents").collect()


def test_service_topic_feeds_the_stock_once(spark, scratch):
    from biblioflow.streaming import service

    at = dt.datetime(2026, 1, 5)
    # Made-up posts and requests; at equal times posts apply first, then smaller ids.
    posts = [(i, at + dt.timedelta(minutes=i % 5), json.dumps({"isbn": "AB"[i % 2], "action": ["pret", "retour"][i % 3 > 0], "login": "u", "quantite": 2})) for i in range(12)]
    posts += [(50, at, "{bad"), (51, at, json.dumps({"isbn": "NEW", "action": "retour", "login": "u"}))]
    requests = [(i, at + dt.timedelta(minutes=i % 4), ["emprunter", "retourner"][i % 2], "ABC"[i % 3], None) for i in range(10)]
    books = spark.createDataFrame([("A", 3), ("B", 1), ("C", 0)], "isbn string, stock_actuel bigint")
    seed, root = spark.createDataFrame([("A", 4, 3), ("B", 1, 1), ("S", 1, None)], "isbn string, stock_initial bigint, stock_actuel bigint"), os.path.join(scratch, "service")
    schemas = {"posts": "post_id bigint, received_at timestamp, body string", "requests": "request_id bigint, requested_at timestamp, kind string, isbn string, login string"}
    for k in range(3):  # two deliveries, then a restart that finds nothing new
        for name, all_rows in (("posts", posts), ("requests", requests)):
            part = all_rows[k::2] if k < 2 else []
            if part:
                spark.createDataFrame(part, schemas[name]).write.mode("append").parquet(os.path.join(scratch, name))
        streams = [spark.readStream.schema(schemas[name]).parquet(os.path.join(scratch, name)) for name in schemas]
        service.publish_service(*streams, books, root)
        service.follow_topic(spark.readStream.schema(service.MESSAGE_SCHEMA).parquet(f"{root}/topic"), root)
    events = [(sent, 0, i, json.loads(body)["isbn"], json.loads(body)["action"], json.loads(body).get("quantite", 1)) for i, sent, body in posts if body != "{bad"]
    known = {"A": 3, "B": 1, "C": 0}
    events += [(sent, 1, i, isbn, "pret" if kind == "emprunter" else "retour", 1) for i, sent, kind, isbn, _ in requests if kind == "retourner" or known[isbn] > 0]
    start, expected = {"A": (4, 3), "B": (1, 1), "S": (1, None)}, []
    for isbn in sorted({e[3] for e in events} | set(start)):
        own = sorted(e for e in events if e[3] == isbn)
        level = start.get(isbn, (0, 0))[1]
        for *_, action, quantity in own:
            level = max(level - quantity, 0) if action == "pret" else level + quantity
        expected.append((isbn, start.get(isbn, (0, 0))[0], level, sum(e[1] == 0 for e in own), sum(e[1] == 1 for e in own)))
    assert rows(service.service_stock(spark, root, seed)) == sorted(expected, key=repr)
    assert spark.read.parquet(f"{root}/topic").count() == len(events)
