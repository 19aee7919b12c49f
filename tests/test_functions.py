"""Column expressions: white space, strict parsing, JSON field rules."""

import datetime as dt

from pyspark.sql import functions as F

from biblioflow.functions import normalised_quantity, parse_object, field, split_words, strict_date, strict_int, strip_to_null, utc_iso_text
from tests.conftest import plan_text
from tests.reference import WHITESPACE, quantity


def test_strip_uses_the_full_whitespace_class(spark):
    values = [" a ", "\ta\t", " a ", "　 a b ", "\x1ca\x1f", "   ", "", None, "a​b"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_to_null(F.col("v"))).collect()]
    expected = [(v.strip(WHITESPACE) or None) if v is not None else None for v in values]
    assert got == expected


def test_strict_int_and_date(spark):
    counts = ["3", "-1", "0", "+2", "3.0", "2,5", "1_000", "abc", "", " 4 ", "99999999999"]
    df = spark.createDataFrame([(v,) for v in counts], "v string")
    got = [r[0] for r in df.select(strict_int(F.col("v"))).collect()]
    assert got == [3, -1, 0, 2, None, None, None, None, None, None, None]
    dates = ["2021-02-28", "2021-02-30", "2021-2-3", "2012/04/07", "05/01/2003", "2019", "", "15 mars 2011"]
    df = spark.createDataFrame([(v,) for v in dates], "v string")
    got = [r[0] for r in df.select(strict_date(F.col("v"))).collect()]
    assert got == [dt.date(2021, 2, 28)] + [None] * 7


def test_quantity_normalisation_matches_the_rule(spark):
    payloads = [
        '{}', '{"quantite": null}', '{"quantite": 0}', '{"quantite": -4}', '{"quantite": true}',
        '{"quantite": "abc"}', '{"quantite": "2.7"}', '{"quantite": [1]}', '{"quantite": {}}',
        '{"quantite": 2.7}', '{"quantite": 3}', '{"quantite": " 3 "}', '{"quantite": "+4"}',
        '{"quantite": 1e2}', '{"quantite": 99999999999999999999}', '{"quantite": "\\u00a05\\t"}',
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    got = [r[0] for r in df.select(normalised_quantity(field(parse_object(F.col("p")), "quantite"))).collect()]
    import json

    expected = [quantity("quantite" in json.loads(p), json.loads(p).get("quantite")) for p in payloads]
    assert got == expected
    assert got[:12] == [1, 1, 1, 1, 1, 1, 1, 1, 1, 2, 3, 3]


def test_parse_object_rejects_repeated_keys_and_non_objects(spark):
    texts = ['{"a": 1}', '{"a": 1, "a": 2}', '{"x": {"y": 1, "y": 2}}', "[]", "0", "null", '""', "{bad", None, ' {"a": [1]} ']
    # Made-up documents with text after the object.
    texts += ['{"a": 1} junk', '{"a": 1}{"b": 2}', '{"a": 1}}', '{"a": 1},{"b": 2}', '{"a": 1}]', '{"a": "x]"}\n']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_object(F.col("t")).isNotNull()).collect()]
    assert got == [True, False, False, False, False, False, False, False, False, True] + [False] * 5 + [True]


def test_parse_object_parses_a_text_once(spark):
    parsed = spark.range(3).select(F.col("id").cast("string").alias("t")).select(parse_object(F.col("t")).isNotNull())
    code = plan_text(parsed, "codegen").partition("Generated code:")[2]
    assert code.count("parseJson(") == 1


def test_split_words_keeps_case_and_punctuation(spark):
    # Made-up line mixing every kind of separator the files contain.
    line = " Sac\tsac, sac «mot\x1c  　fin "
    df = spark.createDataFrame([(line,), ("   ",), ("",)], "v string")
    got = [r[0] for r in df.select(split_words(F.col("v"))).collect()]
    assert got == [line.split(), [], []]


def test_utc_iso_text_drops_a_zero_fraction(spark):
    df = spark.createDataFrame([(1767607200000000,), (1767607200000005,), (1793511000000000,), (1793514600000000,)], "micros bigint").select(
        F.timestamp_micros("micros").alias("ts")
    )
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r[0] for r in df.select(utc_iso_text(F.col("ts"))).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == ["2026-01-05T10:00:00", "2026-01-05T10:00:00.000005", "2026-11-01T05:30:00", "2026-11-01T06:30:00"], zone


def test_payload_time_is_read_as_utc_in_any_session_zone(spark):
    from biblioflow.functions import utc_timestamp_from_text

    texts = ["2026-01-05T00:05:00", "2026-01-05T23:59:59.123456", "not a time", "2026-01-05T00:05:00+02:00", None,
             "2026-11-01T05:30:00", "2026-11-01T06:30:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    expected = [1767571500000000, 1767657599123456, None, None, None, 1793511000000000, 1793514600000000]
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r[0] for r in df.select(F.unix_micros(utc_timestamp_from_text(F.col("t")))).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == expected, zone
