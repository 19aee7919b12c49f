"""Tokenising text lines and counting words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.functions import split_words


def tokenize(lines: DataFrame, column: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per white-space-separated token: the ``keep`` columns, ``position`` (from 1) and ``word``.

    Blank lines give no rows; case, accents and punctuation stay in the
    token, so ``Sac``, ``sac`` and ``sac,`` differ.
    """
    return lines.select(*keep, F.posexplode(split_words(F.col(column))).alias("_pos", "word")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("position"), "word"
    )


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of every distinct word, compared by exact code points.

    Counting is partial per map task before the shuffle, so a very frequent
    word adds one row per task, not one per occurrence.
    """
    words = lines.select(F.explode(split_words(F.col(column))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("count"))
