"""Shared pieces: fold assignment, bounded training samples, shared folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.config import shared_dir


def in_fold(id_column: Column, folds: int, fold: int) -> Column:
    """Whether ``crc32(id as text) mod folds`` equals ``fold`` (false for a null id)."""
    return F.coalesce(F.crc32(id_column.cast("string")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, class_column: str, key: Column, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, or all of a smaller class.

    Rows are kept where the hash of ``key`` falls below the share that the
    class needs, so the choice is the same in every run and needs no sort.
    """
    sizes = rows.groupBy(class_column).count().withColumnRenamed(class_column, "_class")
    share = F.least(F.lit(1.0), F.lit(float(per_class)) / F.col("count"))
    draw = F.pmod(F.xxhash64(key.cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    joined = rows.join(F.broadcast(sizes), rows[class_column] == F.col("_class"))
    return joined.where(draw < share).drop("_class", "count")


def sampled_texts(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``documents`` (``doc_id``, ``text``) with one of ``ids``, stored for repeated passes.

    ``ids`` is a bounded sample drawn before any text is read, so it is
    broadcast and texts are only filtered, never shuffled.  Its other
    columns are kept.
    """
    return stored(documents.select("doc_id", "text").join(F.broadcast(ids.distinct()), "doc_id"), "sample")


def texts_of(column: pa.Array) -> Iterator[str | None]:
    """The texts of an Arrow column one by one, so that a task never holds a second copy of a whole batch."""
    return (text.as_py() for text in column)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared one for a table of this run."""
    return f"{shared_dir(spark)}/biblioflow/llm/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read back, which cuts its lineage."""
    spark = df.sparkSession
    folder = fresh_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
