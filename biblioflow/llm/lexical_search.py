"""Ranked lexical search: the documents that best match each item by BM25.

Each document is reduced to a bag: how often it holds each term of the
items.  Documents with equal bags and equal length factors score alike for
every item, so each such class is scored once, and its members are put
back, smallest id first, when the ranking is written.

All scores are whole numbers.  With N documents that have terms, L terms in
all of them, n in one document and df documents holding a term:

* weight of a term: ``floor(1000 * ln((2N + 2) / (2df + 1)))``
* length factor of a document: ``25 + (75 * n * N) div L``
* score: sum over the item's terms, repeats included, of
  ``weight * (1000000000 * tf div (1000 * tf + 8 * factor))``
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biblioflow.llm.common import stored
from biblioflow.sources.tables import read_table

#: Documents listed per item.
LISTED = 10
#: Bytes of item text searched in one pass over the documents.
ITEM_BYTES = 1 << 24
#: Scores held at once by a task, documents times items.
SCORE_CELLS = 1 << 21

_BYTES = bytes(range(256))
#: Letters A-Z in lower case, and a space for every ASCII character but letters and digits.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in _BYTES).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(FOLDED).split() if text else []


class ItemTerms:
    """Terms of a block of items: a number for each, and the items that hold it with their counts."""

    def __init__(self, texts: list[list[bytes]]):
        self.numbers = {term: i for i, term in enumerate(sorted({t for text in texts for t in text}))}
        held = sorted((self.numbers[t], item, n) for item, text in enumerate(texts) for t, n in Counter(text).items())
        terms, self.items, self.counts = np.array(held, dtype=np.int64).reshape(-1, 3).T
        self.starts = np.searchsorted(terms, np.arange(len(self.numbers) + 1))
        self.size = len(texts)


def bag_documents(documents: DataFrame, terms: ItemTerms) -> DataFrame:
    """``doc_id``, number of terms ``n`` and ``bag`` (pairs of term number and count, ascending) of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(terms.numbers)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                counts = Counter(map(number, words))
                counts.pop(None, None)
                sizes.append(len(words))
                found.append(np.array(sorted(counts.items()), dtype="<i4").tobytes())
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "n", "bag"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(bags, "doc_id long, n long, bag binary")


def _pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term number and count of every pair in a column of bags."""
    lengths = np.array([len(bag) // 8 for bag in column.to_pylist()], dtype=np.int64)
    pairs = np.frombuffer(b"".join(column.to_pylist()), dtype="<i4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(lengths)), lengths), pairs[:, 0], pairs[:, 1]


def document_frequencies(bags: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of ``size`` terms; tasks add up their own documents first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_pairs(batch["bag"])[1], minlength=size)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["term", "df"])

    counted = bags.select("bag").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    frequencies = np.zeros(size, dtype=np.int64)
    for term, df in counted.collect():  # one row per term of the block of items
        frequencies[term] = df
    return frequencies


def bag_classes(bags: DataFrame, documents: int, length: int, listed: int) -> DataFrame:
    """``factor``, ``bag`` and the ``listed`` smallest ``ids`` of each class of documents that score alike.

    Rows meet by a hash and are told apart by the bags themselves.  Each
    task keeps its smallest ids before rows move, so a class that holds
    much of the table stays small.
    """
    factor = F.expr(f"25 + (cast(75 * n as decimal(38,0)) * {documents}) div {length}").alias("factor")
    rows = bags.where("length(bag) > 0 and doc_id is not null").select("doc_id", factor, "bag")
    key = ["hash", "factor", "bag"]
    place = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id"))
    smallest = rows.withColumn("hash", F.xxhash64("factor", "bag")).withColumn("place", place).where(F.col("place") <= listed)
    return smallest.groupBy(*key).agg(F.sort_array(F.collect_list("doc_id")).alias("ids")).select("factor", "bag", "ids")


class Best:
    """The best classes of each item found so far: score, then smallest id."""

    def __init__(self, items: int, listed: int):
        self.listed = listed
        self.least = np.ones(items, dtype=np.int64)
        self.held = np.empty((0, 4), dtype=np.int64)

    def add(self, items: np.ndarray, scores: np.ndarray, first: np.ndarray, row: np.ndarray) -> None:
        every = np.concatenate([self.held, np.stack([items, scores, first, row], axis=1)])
        every = every[np.lexsort((every[:, 2], -every[:, 1], every[:, 0]))]
        starts = np.searchsorted(every[:, 0], np.arange(len(self.least)))
        place = np.arange(len(every)) - starts[every[:, 0]]
        last = place == self.listed - 1
        self.least[every[last, 0]] = every[last, 1]
        self.held = every[place < self.listed]


def score_classes(classes: DataFrame, terms: ItemTerms, weights: np.ndarray, listed: int) -> DataFrame:
    """``item``, ``score`` and ``ids`` of the best classes that each task finds for each item."""
    shared = classes.sparkSession.sparkContext.broadcast((terms.starts, terms.items, terms.counts, weights, terms.size))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, items, counts, weight, size = shared.value
        best, ids = Best(size, listed), {}
        step, seen = max(1, SCORE_CELLS // size), 0
        for batch in batches:
            for low in range(0, batch.num_rows, step):
                part = batch.slice(low, step)
                factor = part["factor"].to_numpy(zero_copy_only=False)
                row, term, tf = _pairs(part["bag"])
                value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * factor[row]))
                totals = np.zeros(part.num_rows * size, dtype=np.int64)
                fan = starts[term + 1] - starts[term]
                ends = np.cumsum(fan)
                cuts = np.searchsorted(ends, np.arange(0, ends[-1], SCORE_CELLS), side="left").tolist() + [len(fan)]
                for a, b in zip(cuts[:-1], cuts[1:]):
                    pair = np.repeat(np.arange(a, b), fan[a:b])
                    at = starts[term[pair]] + np.arange(len(pair)) - (ends - fan)[pair] + (ends - fan)[a]
                    np.add.at(totals, row[pair] * size + items[at], value[pair] * counts[at])
                totals = totals.reshape(-1, size)
                found, item = np.nonzero(totals >= best.least)
                members = part["ids"].to_pylist()
                first = np.array([own[0] for own in members], dtype=np.int64)
                best.add(item, totals[found, item], first[found], found + seen)
                ids.update(zip(range(seen, seen + len(members)), members))
                ids = {i: ids[i] for i in np.unique(best.held[:, 3]).tolist()}
                seen += len(members)
        item, total, _, row = best.held.T
        yield pa.record_batch(
            [pa.array(item), pa.array(total), pa.array([ids[i] for i in row.tolist()], pa.list_(pa.int64()))],
            ["item", "score", "ids"],
        )

    return classes.mapInArrow(score, "item long, score long, ids array<long>")


def _search_block(documents: DataFrame, texts: list[tuple[int, list[bytes]]], listed: int) -> DataFrame:
    """The ranking for one block of items, given with their terms."""
    spark = documents.sparkSession
    terms = ItemTerms([text for _, text in texts])
    bags = stored(bag_documents(documents, terms), "bags")
    count, length = bags.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    frequencies = document_frequencies(bags, len(terms.numbers))
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) for df in frequencies.tolist()], dtype=np.int64)
    found = score_classes(bag_classes(bags, count, length, listed), terms, weights, listed)
    top = Window.partitionBy("item").orderBy(F.desc("score"), F.col("ids")[0])
    classes = found.withColumn("place", F.row_number().over(top)).where(F.col("place") <= listed)
    members = classes.select("item", "score", F.explode("ids").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(texts)], "item long, item_id long")
    ranked = members.withColumn("rank", rank).where(F.col("rank") <= listed)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, listed: int = LISTED) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``listed`` best documents of each item.

    ``documents`` holds ``doc_id`` and ``text``, ``items`` ``item_id`` and
    ``text``; other columns are left alone.  Only scores above 0 are
    listed, equal ones by ascending ``doc_id``.  Texts that are null or
    have no term match nothing.  A repeated item counts once, different
    texts under one ``item_id`` are one item with the terms of all, and
    items without an id are left out.  Every row of ``documents`` counts,
    repeated ones too; one without an id counts but is not listed.  Items
    are searched in blocks of bounded size, one pass over the documents each.
    """
    spark = documents.sparkSession
    asked = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // ITEM_BYTES + 1
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        own: dict[int, list[bytes]] = {}
        for item_id, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            own.setdefault(item_id, []).extend(terms_of(text))
        texts = [(item_id, terms) for item_id, terms in sorted(own.items()) if terms]
        if texts:
            ranked = ranked.unionByName(_search_block(documents, texts, listed))
    return ranked


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matching documents of every benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
