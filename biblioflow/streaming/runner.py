"""Running a stream to the end of its available input."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until an ``availableNow`` query has processed all input, then surface its error if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
    return query


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has written under ``path``, empty if it saw no data."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by per-batch sinks under ``path`` (``batch_id=N`` folders), empty if none."""
    return read_stored(spark, path, schema + ", batch_id BIGINT")
