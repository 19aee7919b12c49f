"""Equi-joins of a large, possibly skewed table to a table with one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.config import BROADCAST_MAX_ROWS

#: A key is hot when it holds more than this share of the large side's rows.
HOT_SHARE = 0.001
#: ... and at least this many rows (small tables need no special care).
MIN_HOT_ROWS = 100_000


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    hot_share: float = HOT_SHARE,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small`` (one row per ``key``), splitting off hot keys.

    Rows of keys holding more than ``hot_share`` of ``big`` (and at least
    ``min_hot_rows`` rows) are joined against a broadcast of their few
    ``small`` rows, so they need no shuffle; at most ``1 / hot_share``
    keys can be hot, which bounds that broadcast.  Rows without a key match
    nothing and stay where they are as well.  All other rows take a normal
    join.  This does not depend on adaptive execution's skew handling
    being on.  ``how`` is ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be inner or left")
    total = big.count()
    threshold = max(int(total * hot_share), min_hot_rows)
    if total <= threshold:
        return big.join(small, key, how)
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    hot = [r[0] for r in counts.where(F.col("_n") > threshold).select(key).collect()]
    is_hot = F.col(key).isNull() | F.col(key).isin(hot)
    hot_part = big.where(is_hot).join(F.broadcast(small.where(F.col(key).isin(hot))), key, how)
    cold_part = big.where(~is_hot).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)


def stream_lookup_join(stream: DataFrame, small: DataFrame, key: str, max_rows: int = BROADCAST_MAX_ROWS, parts: int = 16) -> DataFrame:
    """Left join of a stream to a table with one row per ``key``.

    A table of at most ``max_rows`` rows is broadcast.  Hot keys cannot be
    counted in a stream, so for a larger table every key's rows are spread
    over ``parts`` copies of its table row.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return stream.join(F.broadcast(small), key, "left")
    copies = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    spread = stream.withColumn("_part", F.pmod(F.xxhash64(*stream.columns), F.lit(parts)).cast("int"))
    return spread.join(copies, [key, "_part"], "left").drop("_part")
