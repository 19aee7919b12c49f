"""Hot-key split of lookups equals a plain join."""

import pytest
from pyspark.sql import functions as F

from biblioflow.operators.joins import lookup_join, stream_lookup_join
from tests.conftest import plan_text, rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_split_equals_plain_join(spark, how):
    # Made-up requests: one ISBN named by a third of them, NULL keys, keys without a match.
    big = spark.createDataFrame(
        [(i, "HOT" if i % 3 == 0 else (None if i % 11 == 0 else f"K{i % 40}")) for i in range(3000)],
        "request_id bigint, isbn string",
    )
    small = spark.createDataFrame([("HOT", 1)] + [(f"K{i}", i) for i in range(30)], "isbn string, stock bigint")
    split = lookup_join(big, small, "isbn", how, hot_share=0.05, min_hot_rows=10)
    assert rows(split) == rows(big.join(small, "isbn", how))
    assert "BroadcastHashJoin" in plan_text(split)
    assert rows(lookup_join(big, small, "isbn", how)) == rows(big.join(small, "isbn", how))


def test_keyless_rows_are_not_shuffled(spark):
    # Made-up requests, half of them without an ISBN.
    big = spark.createDataFrame([(i, f"K{i % 40}" if i % 2 else None) for i in range(2000)], "request_id bigint, isbn string")
    small = spark.createDataFrame([(f"K{i}", i) for i in range(40)], "isbn string, stock bigint")
    split = lookup_join(big, small, "isbn", "left", hot_share=0.1, min_hot_rows=10)
    assert rows(split) == rows(big.join(small, "isbn", "left"))
    assert "isnotnull(isbn" in plan_text(split)


def test_stream_join_spreads_one_key_over_tasks(spark):
    big = spark.createDataFrame([(i, "HOT" if i % 2 else None) for i in range(2000)], "request_id bigint, isbn string")
    small = spark.createDataFrame([("HOT", 1), ("K", 2)], "isbn string, stock bigint")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = stream_lookup_join(big, small, "isbn", max_rows=1)
        assert rows(joined) == rows(big.join(small, "isbn", "left"))
        tasks = joined.where("isbn = 'HOT'").select(F.spark_partition_id()).distinct().count()
        assert tasks > 2 and joined.where("isbn IS NULL").select(F.spark_partition_id()).distinct().count() > 2
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
