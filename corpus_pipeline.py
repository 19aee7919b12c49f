"""Prepare documents for training: filter, deduplicate, decontaminate and tokenise.

Each stage takes the documents that the stage before it kept, and learns
what it needs from them.  Stages are written to the shared folder one by
one, so a later failure does not repeat earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.config import broadcast_if_small
from biblioflow.llm import bpe, decontamination, jaccard_join, quality, toxicity
from biblioflow.llm.common import stored
from biblioflow.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in ``rejected``; rows without an id stay."""
    return docs.join(broadcast_if_small(stored(rejected.select("doc_id").distinct(), "rejected")), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(lexicon)("text")["score"] < toxicity.TOXIC_FROM)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality reaches the threshold."""
    model = quality.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality(model)("text") >= quality.GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = jaccard_join.similar_groups(docs)
    return without(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return without(docs, decontamination.benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and token ids of each remaining document."""
    return bpe.encode_texts(docs, bpe.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
