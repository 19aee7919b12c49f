"""Archives, address verdicts and neighbours on small made-up tables."""

import base64
import gzip
import hashlib
import io
import json
import math
import os
import random
import re
import zipfile
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from biblioflow.llm import nearest_neighbours, url_filter, warc_packages
from biblioflow.llm.common import fresh_folder


def test_archived_pages_come_back_whole(spark):
    pages = [(1, "http://a/x\r\n{y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 100_000), (6, "u", "a\r\n\r\nb")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    packages = warc_packages.write_packages(warc_packages.with_revisits(frame), fresh_folder(spark, "test"))
    found = {r.page_id: r for r in warc_packages.read_packages(packages).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, 6: None}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload_digest == warc_packages.payload_digest(payload)
        assert found[page_id].payload == (None if found[page_id].refers_to else payload)
    none = warc_packages.write_packages(warc_packages.with_revisits(frame.limit(0)), fresh_folder(spark, "test"))
    assert warc_packages.read_packages(none).count() == 0


def test_members_are_located_in_wide_directories():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_STORED) as package:
        for i in range(66_000):  # more entries than the short form can count
            package.writestr(f"{i}", f"{i}")
    file = pa.BufferReader(data.getvalue())
    members = warc_packages.package_members(file)
    assert len(members) == 66_000
    assert all(file.read_at(members[k].size, members[k].start).decode() == k for k in ("0", "777", "65999"))


def test_rules_win_over_the_model_and_names_are_split(spark):
    urls = ["https://Sub.Example.ORG/es/1?q", "http://example.org/en/17#x", "x://a.com/fr/", "x://a.com/de/z", "x://notcom/de/", None, "no address", "a://b.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    counts = spark.createDataFrame([("red", 50), ("house", 40), ("hou", 1)], "word string, n bigint")
    found = url_filter.judge_urls(pages, counts).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["example.org/es/", "example.org/en/1", "com/fr/", "com/de/", None, None, None, None]
    assert [r.verdict for r in found[:4]] == ["block", "block", "allow", "block"]
    assert (found[0].host, found[0].path) == ("sub.example.org", "/es/1")
    assert [(r.host, r.path) for r in found[5:]] == [("", ""), ("", ""), ("b.net", "")]
    assert url_filter.split_name("redhousezz", {"red": 50, "house": 40, "hou": 1}, 91) == ["red", "house", "?"]
    assert url_filter.judge_urls(pages.limit(0), counts.limit(0)).count() == 0


def test_address_scores_equal_naive_bayes_by_hand(spark):
    draw = random.Random(6)
    words = {"red": 50, "house": 40, "hou": 1, "se": 3, "blue": 20, "boat": 9, "rare": 1}
    urls = [None, "", "x://", "x://a.b/" + "redboat" * 300]
    for _ in range(150):
        host = "".join(draw.choices(list(words), k=2)) + draw.choice([".org", ".com", ".net", ".example.org"])
        urls.append(f"http://{host}/{draw.choice(['fr', 'de', 'es', 'en'])}/{draw.choice(list(words))}{draw.choice(['zz', '', '17'])}?q")
    urls += urls[10:14] * 3
    pages = spark.createDataFrame([(i // 2, url, "x", 1.0) for i, url in enumerate(urls)], "page_id bigint, url string, host string, score double")
    found = url_filter.judge_urls(pages, spark.createDataFrame(list(words.items()), "word string, n bigint")).collect()
    assert len(found) == len(urls)

    def tokens(row):
        for mark, text in (("h", row.host), ("p", row.path)):
            for name in re.findall(r"[a-z]+|[0-9]+", text):
                yield from ((mark, word) for word in (["#"] if name.isdigit() else url_filter.split_name(name, words, sum(words.values()))))

    seen = {kind: Counter(token for row in found if row.rule and row.verdict == kind for token in tokens(row)) for kind in ("allow", "block")}
    kinds = len(seen["allow"] | seen["block"])
    rows = {kind: sum(1 for row in found if row.rule and row.verdict == kind) for kind in seen}
    for row in found:
        logs = {kind: math.log(rows[kind] + 1) + sum(math.log((n[t] + 1) / (n.total() + kinds + 1)) for t in tokens(row)) for kind, n in seen.items()}
        assert row.score == pytest.approx(logs["allow"] - logs["block"], abs=1e-6)
        assert row.rule or row.verdict == ("allow" if row.score >= 0 else "block")


def test_neighbours_agree_with_all_distances(spark):
    draw = random.Random(1)
    vectors = [(i, [float(draw.randrange(-8, 9)) for _ in range(6)]) for i in range(700)]
    vectors += [(1000 + i, [1.0] * 6) for i in range(30)] + [(2000, None), (2001, [0.0] * 6), (2002, [1.0, None] * 3), (2003, [math.nan] * 6), (2004, [])]
    frame = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
    found = nearest_neighbours.nearest_neighbours(frame, frame.where("vec_id % 100 = 0"), shard_rows=200).collect()
    usable = {i: v for i, v in vectors if i < 2000 and any(v)}
    asked = [i for i in usable if i % 100 == 0]
    hits = 0
    for query in asked:
        exact = sorted((math.dist(v, usable[query]), i) for i, v in usable.items() if i != query)[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [rank for rank, *_ in own] == list(range(1, 11))
        hits += len({i for _, i in exact} & {i for _, i, _ in own})
    assert hits >= 0.9 * 10 * len(asked) and len(found) == 10 * len(asked)
    assert nearest_neighbours.nearest_neighbours(frame.limit(0), frame).count() == 0


def test_package_of_another_tool(spark):
    def record(number, body):
        # A made-up record, as crawlers write them.
        http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{number}>\r\nWARC-Date: 2026-01-05T00:00:00Z\r\nWARC-Target-URI: http://a.org/{number}\r\n"
        return gzip.compress(f"{head}WARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(http)}\r\n\r\n".encode() + http + b"\r\n\r\n")

    folder = fresh_folder(spark, "foreign")
    os.makedirs(folder)
    lines = ["!meta 0 {}"]
    with zipfile.ZipFile(f"{folder}/other.wacz", "w", zipfile.ZIP_STORED) as package:
        for name in ("a.warc.gz", "b.warc.gz"):
            records = [record(f"{name[0]}{i}", b"page %d" % i * 50) for i in range(4)]
            package.writestr(f"archive/{name}", b"".join(records))
            for i, one in enumerate(records):
                place = {"url": "x", "offset": sum(map(len, records[:i])), "length": len(one), "filename": name, "status": "200"}
                lines.append(f"org,a)/{i} 20260105000000 {json.dumps(place)}")
        package.writestr("datapackage.json", "{}")
        package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(lines).encode()))
    paths = spark.createDataFrame([(f"{folder}/other.wacz",)], "path string")
    found = warc_packages.read_packages(paths).collect()
    assert sorted((r.url, bytes(r.payload)) for r in found) == sorted((f"http://a.org/{n}{i}", b"page %d" % i * 50) for n in "ab" for i in range(4))
    assert {r.page_id for r in found} == {None}


def test_packages_are_read_by_several_tasks_and_records_are_dated(spark, monkeypatch):
    pages = spark.createDataFrame([(i, f"http://h{i}.org/x", "y" * 900 + str(i)) for i in range(60)], "page_id long, url string, html string").repartition(6)
    packages = warc_packages.write_packages(warc_packages.with_revisits(pages), fresh_folder(spark, "several"))
    read = warc_packages.read_packages(packages)
    assert read.count() == 60 and read.select(F.spark_partition_id()).distinct().count() > 1
    record = zlib.decompress(warc_packages.warc_record(1, None, b"", None), wbits=31)
    assert re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", record)
