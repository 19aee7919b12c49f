"""Text files read line by line, with each line's number within its file.

Spark's text source splits large files across tasks and carries no line
numbers.  Lines are numbered without gathering a file in one task: every
row gets ``monotonically_increasing_id()`` at the scan (consecutive within
a file split), splits are counted, and each split is shifted by the lines
of the earlier splits of its file.  The scan is stored once, so counts and
lines come from the same cut into splits.  Only the per-split counts (one
row per split) are joined back, broadcast when the number of splits,
bounded at planning time, is small.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biblioflow.config import BROADCAST_MAX_ROWS, run_dir


def decoded_path(file_path: Column) -> Column:
    """A file URI as a plain path string (``%20`` back to a space; a literal ``+`` kept)."""
    return F.url_decode(F.regexp_replace(file_path, "\\+", "%2B"))


def relative_path(file_path: Column, root: str) -> Column:
    """``file_path`` (a URI, as in ``_metadata.file_path``) relative to the folder ``root``."""
    if "://" in root:
        local = urlparse(root).path
    else:
        local = root[len("file:"):] if root.startswith("file:") else root
    marker = os.path.normpath(local).rstrip("/") + "/"
    path = decoded_path(file_path)
    pos = F.instr(path, marker)
    return F.when(pos > 0, F.substr(path, pos + F.lit(len(marker)))).otherwise(path)


def _bytes(spark: SparkSession, key: str, default: int) -> int:
    """A byte-size setting of the session (``128m``, ``134217728b``, ...), or ``default``."""
    try:
        value = spark.conf.get(key)
    except Exception:  # not a registered setting in this Spark version
        value = None
    if not value:
        return default
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    text = value.strip().lower().rstrip("b")
    return int(float(text[:-1]) * units[text[-1]]) if text[-1] in units else int(text)


def split_bound(scan: DataFrame) -> int:
    """Upper bound on the number of file splits of a file scan, known without running it.

    Each scan partition packs at most ``maxPartitionBytes / openCostInBytes``
    files (plus one), and a split never spans partitions.
    """
    spark = scan.sparkSession
    max_bytes = _bytes(spark, "spark.sql.files.maxPartitionBytes", 128 << 20)
    open_cost = max(1, _bytes(spark, "spark.sql.files.openCostInBytes", 4 << 20))
    return scan.rdd.getNumPartitions() * (max_bytes // open_cost + 1)


def read_lines(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Every line of every file under ``root``: ``file_name, line_no, value``.

    ``file_name`` is the path relative to ``root``; ``line_no`` counts from
    1 within the file.  Lines are kept as they are: blank lines, tabs,
    Unicode spaces and U+001C stay; only ``\\n``, ``\\r\\n`` and ``\\r`` end a line.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    scan = reader.text(root).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
        F.col("value"),
    )
    path = run_dir(spark, "lines")
    scan.write.parquet(path)
    stored = spark.read.parquet(path)
    splits = stored.groupBy("_file", "_block").agg(F.min("_rid").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    # One offset row per file split: broadcast when the split count is provably small.
    if split_bound(scan) <= BROADCAST_MAX_ROWS:
        offsets = F.broadcast(offsets)
    numbered = stored.join(offsets, ["_file", "_block"])
    return numbered.select(
        relative_path(F.col("_file"), root).alias("file_name"),
        (F.col("_before") + F.col("_rid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "value",
    )
