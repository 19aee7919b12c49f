"""Document quality from trusted positives and unlabelled text.

A linear model over character-shape pairs is fitted by minimising the
non-negative unbiased risk of positive-unlabelled learning: the risk of
the positives, plus the risk of calling unlabelled text negative less the
share of it that positives explain, never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.llm.common import bounded_sample, in_fold, sampled_texts
from biblioflow.llm.language_id import chunks
from biblioflow.sources.tables import read_table

#: Share of good documents assumed where the labels hold no bad ones.
DEFAULT_PRIOR = 0.8
SHAPES = 24
SIZE_FEATURES = 4
FEATURES = SHAPES * SHAPES + SIZE_FEATURES
GOOD_FROM = 0.3


def _shape_table() -> np.ndarray:
    """Shape class of every character code below 0x3000; later codes count as letters."""
    table = np.zeros(0x3000, dtype=np.int64)
    for code in range(len(table)):
        char = chr(code)
        if char.isupper():
            table[code] = 1
        elif char.isalpha():
            table[code] = 0
        elif char.isdigit():
            table[code] = 2
        elif char == "\n":
            table[code] = 3
        elif char.isspace():
            table[code] = 4
        elif char in ".,;:?!":
            table[code] = 5 + ".,;:?!".index(char)
        else:
            table[code] = 11 + code % (SHAPES - 11)
    return table


def shape_features(texts: list[str], table: np.ndarray) -> np.ndarray:
    """One row per text: roots of the shares of neighbouring shape pairs, then length and repetition measures."""
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for i, text in enumerate(texts):
        # One text at a time: these arrays take many times its own size.
        codes = np.frombuffer(f"{text}\n".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        shapes = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], 0)
        counts = np.bincount(shapes[:-1] * SHAPES + shapes[1:], minlength=SHAPES * SHAPES)
        out[i, :-SIZE_FEATURES] = np.sqrt(counts / max(counts.sum(), 1))
        lines = text.split("\n")
        words = text.split()
        out[i, -4] = np.log1p(len(text)) / 10
        out[i, -3] = len(set(lines)) / len(lines)
        out[i, -2] = len(set(words)) / max(len(words), 1)
        out[i, -1] = min(len(text) / max(len(words), 1), 50) / 10
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights over the shape features and the class prior they were fitted with."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))


def fit_nonnegative_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, ridge: float = 1e-4
) -> QualityModel:
    """Minimise the non-negative risk with logistic loss by Adam.

    Where the negative part of the risk would fall below zero, the step
    goes up its gradient instead, which undoes overfitting.
    """
    weights, bias = np.zeros(positive.shape[1], dtype=np.float32), 0.0
    first, second = np.zeros(len(weights) + 1, dtype=np.float32), np.zeros(len(weights) + 1, dtype=np.float32)
    for step in range(1, steps + 1):
        on_positive = np.clip(positive @ weights + bias, -30, 30)
        on_unlabelled = np.clip(unlabelled @ weights + bias, -30, 30)
        negative_risk = np.logaddexp(0, on_unlabelled).mean() - prior * np.logaddexp(0, on_positive).mean()
        p, u = 1 / (1 + np.exp(-on_positive)), 1 / (1 + np.exp(-on_unlabelled))
        up_p, down_p, down_u = prior * (p - 1) / len(p), -prior * p / len(p), u / len(u)
        if negative_risk >= 0:
            on_p, on_u = up_p + down_p, down_u
        else:
            on_p, on_u = -down_p, -down_u
        slope = np.append(on_p @ positive + on_u @ unlabelled + ridge * weights, on_p.sum() + on_u.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], float(bias - move[-1])
    return QualityModel(weights, bias, prior)


def _parts(column: pa.Array, rows: int = 256) -> Iterator[list[str]]:
    """The texts of an Arrow column in short lists; null counts as empty."""
    for start in range(0, len(column), rows):
        yield from chunks([text or "" for text in column.slice(start, rows).to_pylist()])


def _features_of(rows: DataFrame) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _shape_table()
        for batch in batches:
            for part in _parts(batch["text"]):
                packed = shape_features(part, table).astype(np.float16)
                yield pa.record_batch([pa.array([row.tobytes() for row in packed], pa.binary())], ["features"])

    return rows.select("text").mapInArrow(extract, "features binary")


def _collected(rows: DataFrame) -> np.ndarray:
    packed = rows.toPandas()["features"]
    return np.array([np.frombuffer(row, dtype=np.float16) for row in packed], dtype=np.float32).reshape(-1, FEATURES)


def learn_quality(
    documents: DataFrame, labels: DataFrame, per_class: int = 5_000, prior: float | None = None
) -> QualityModel | None:
    """Fit the model on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``).

    About ``per_class`` positives and as many documents of any kind are
    used.  ``prior`` defaults to the share of positives among the labelled
    documents.  Without positives there is nothing to learn: None.
    """
    known = documents.select("doc_id").join(
        labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality")), "doc_id"
    )
    sizes = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    if not sizes.get(1):
        return None
    if prior is None:
        prior = sizes[1] / sum(sizes.values()) if len(sizes) > 1 else DEFAULT_PRIOR
    positive = bounded_sample(known.where("quality = 1"), "quality", F.col("doc_id"), per_class)
    unlabelled = bounded_sample(documents.select("doc_id", F.lit(0).alias("kind")), "kind", F.col("doc_id"), per_class)
    features = (_collected(_features_of(sampled_texts(documents, ids))) for ids in (positive, unlabelled))
    return fit_nonnegative_risk(*features, prior)


def quality(model: QualityModel | None):
    """A column function from a text to its score (0 to 1, higher is better); null counts as empty.

    Without a model every score is the default prior.
    """
    if model is None:
        return lambda text: F.lit(DEFAULT_PRIOR)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _shape_table()
        for batch in batches:
            parts = [model.score(shape_features(part, table)) for part in _parts(batch)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))

    return score


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` for each row of ``documents``; other columns are not read."""
    return documents.select("doc_id", quality(model)("text").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = learn_quality(documents.where(~held_out), read_table(spark, data_dir, "labels"))
    scored = score_quality(documents, model)
    good = (F.col("score") >= GOOD_FROM).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", good.alias("predicted"))
