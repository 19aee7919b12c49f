"""Access to the stored tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_thin(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer partitions than that.

    A table stored as one large file (one row group) is read by one task;
    row-heavy work after it (JSON decoding) then runs on one core.  A scan
    that already has enough partitions, as any large table does, is left
    as it is, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return _spread(df, cores)
    return df


def _spread(df: DataFrame, n: int) -> DataFrame:
    """Hash-partition on every column: as even as round-robin here, and
    deterministic on retry without the sort round-robin needs."""
    return df.repartition(n, *df.columns)


def stream_glob(path: str) -> str:
    """A path a file stream source accepts.

    File stream sources need a folder or a glob; a single file is turned
    into a glob that matches exactly that file.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local) or path.endswith(".parquet") and not os.path.isdir(local):
        head, tail = path[:-1], path[-1]
        return f"{head}[{tail}]"
    return path


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name`` from its earliest file, schema taken from the stored files.

    When the stored table scans into fewer partitions than there are
    cores (one large file), each micro-batch is spread round-robin over
    all cores before any row-heavy work; a table of many files is read as
    it is.
    """
    path = table_path(data_dir, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_glob(path))
    cores = spark.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() < cores:
        stream = _spread(stream, cores)
    return stream
