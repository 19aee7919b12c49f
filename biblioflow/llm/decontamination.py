"""Find benchmark items that documents repeat.

Benchmark items form a small inverted index with BM25 impacts.  Its terms
are pairs of neighbouring words, which unrelated texts seldom share, and
its lists are cut into blocks that know their largest impact.  Every document is cut
into overlapping passages, each of which is a query: a passage whose best
possible score stays below the threshold is left at once, and the others
walk the lists by the block-max WAND rule and retrieve every item at or
above the threshold.  An item longer than a passage is indexed in parts
that overlap, and any of them retrieves it.  An item counts as leaked if the
text there also repeats word runs of its question and of its answer.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.llm.common import stored, texts_of
from biblioflow.sources.tables import read_table

WORD = re.compile(r"[^\W_]+")
#: BM25's saturation and length parameters.
K1, B = 1.2, 0.75
#: Words of a passage and between the starts of neighbouring passages.
PASSAGE, STRIDE = 96, 48
#: Share of an item's own score that a passage must reach.
RETRIEVED = 0.4
#: Words in a compared run, and the share of a part's runs that must be repeated.
RUN, REPEATED = 4, 0.5
BLOCK = 16


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def question_and_answer(words: list[str]) -> tuple[list[str], list[str]]:
    """An item's opening two thirds and its end: what is asked and what completes it."""
    cut = max(1, len(words) * 2 // 3)
    return words[:cut], words[cut:]


def runs(words: list[str]) -> set[tuple[str, ...]]:
    width = min(RUN, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


class BenchmarkIndex:
    """Impact-scored posting lists over the items, in item order, with block maxima.

    A posting's impact is the term's weight in the item over the item's
    own full score, so one threshold serves items of every length.  The
    items may be a part of a larger set: ``total``, ``mean`` (pairs in an
    item) and ``repeated`` (items that hold a pair, where more than one
    does) speak of the whole set, so scores do not depend on the part.
    """

    def __init__(self, items: list[tuple[int, str]], repeated: dict[str, int], total: int, mean: float):
        self.ids = [item for item, _ in items]
        self.texts = [text for _, text in items]
        self.numbers: dict[str, int] = {}
        pairs: list[np.ndarray] = []
        #: The item of each indexed part.
        self.item_of: list[int] = []
        for item, text in enumerate(self.texts):
            held = self.pairs(np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)], dtype=np.int64))
            for start in range(0, max(1, len(held) + 1 - STRIDE) if len(held) >= PASSAGE else 1, STRIDE):
                pairs.append(held[start : start + PASSAGE - 1])
                self.item_of.append(item)
        lengths = np.array([len(held) for held in pairs], dtype=np.int64)
        codes, owners = np.concatenate([np.zeros(0, np.int64), *pairs]), np.repeat(np.arange(len(pairs)), lengths)
        order = np.lexsort((owners, codes))
        codes, owners = codes[order], owners[order]
        first = np.flatnonzero((np.diff(codes, prepend=-1) != 0) | (np.diff(owners, prepend=-1) != 0))
        n = np.diff(first, append=len(codes))
        codes, owners = codes[first], owners[first]
        self.terms, starts, sizes = np.unique(codes, return_index=True, return_counts=True)
        found = np.ones(len(self.terms))
        if repeated:
            known = np.array([[self.numbers[word] for word in pair.split(" ")] for pair in repeated], dtype=np.int64)
            found[np.searchsorted(self.terms, known[:, 0] << 32 | known[:, 1])] = list(repeated.values())
        rarity = np.log(1 + (total - found + 0.5) / (found + 0.5))
        impacts = np.repeat(rarity, sizes) * n * (K1 + 1) / (n + K1 * (1 - B + B * lengths[owners] / max(1.0, mean)))
        impacts /= np.bincount(owners, weights=impacts, minlength=len(pairs))[owners]
        # Blocks of a list lie side by side, as its postings do.
        blocks = -(-sizes // BLOCK)
        block_starts = np.cumsum(blocks) - blocks
        inside = np.arange(blocks.sum()) - np.repeat(block_starts, blocks)
        maxima = [np.maximum.reduceat(impacts, at) if len(at) else np.zeros(0) for at in (np.repeat(starts, blocks) + inside * BLOCK, starts)]
        self.most = np.append(maxima[1], 0.0)
        # Views give plain numbers one by one without an object for each posting.
        self.items, self.impacts, self.block_most = memoryview(owners), memoryview(impacts), memoryview(maxima[0])
        self.starts, self.ends, self.block_starts = memoryview(starts), memoryview(starts + sizes), memoryview(block_starts)

    def _numbers(self, words: list[str]) -> np.ndarray:
        return np.array([self.numbers.get(word, -1) for word in words], dtype=np.int64)

    def pairs(self, numbers: np.ndarray) -> np.ndarray:
        """One code per pair of neighbours; -1 where a word is in no item."""
        known = (numbers[:-1] >= 0) & (numbers[1:] >= 0)
        return np.where(known, numbers[:-1] << 32 | numbers[1:], -1)

    def block_of(self, term: int, at: int) -> int:
        return self.block_starts[term] + (at - self.starts[term]) // BLOCK

    def retrieve(self, terms: list[int]) -> list[tuple[int, float]]:
        """Every part of an item whose score for the distinct ``terms`` is at least the threshold."""
        place = {term: self.starts[term] for term in terms}
        found = []
        while True:
            order = sorted((self.items[at], t) for t, at in place.items() if at < self.ends[t])
            bound, pivot = 0.0, None
            for number, term in order:
                bound += self.most[term]
                if bound >= RETRIEVED:
                    pivot = number
                    break
            if pivot is None:
                return found
            lists = [term for number, term in order if number <= pivot]
            at = {term: bisect_left(self.items, pivot, place[term], self.ends[term]) for term in lists}
            inside = [term for term in lists if at[term] < self.ends[term]]
            if sum(self.block_most[self.block_of(term, at[term])] for term in inside) >= RETRIEVED:
                exact = sum(self.impacts[at[term]] for term in inside if self.items[at[term]] == pivot)
                if exact >= RETRIEVED:
                    found.append((pivot, exact))
                following = pivot + 1
            else:
                closing = [self.starts[t] + ((at[t] - self.starts[t]) // BLOCK + 1) * BLOCK for t in inside]
                ends = [self.items[min(self.ends[t], close) - 1] + 1 for t, close in zip(inside, closing)]
                beyond = [number for number, _ in order if number > pivot]
                following = max(pivot + 1, min(ends + beyond, default=pivot + 1))
            for term in lists:
                place[term] = bisect_left(self.items, following, at[term], self.ends[term])

    @staticmethod
    def _repeated(item: list[str], near: list[str]) -> float | None:
        """Share of an item's word runs that ``near`` repeats, or None if it lacks the question or the answer."""
        held = runs(near)
        shares = [len(part & held) / len(part) for part in map(runs, question_and_answer(item)) if part]
        return sum(shares) / len(shares) if min(shares) >= REPEATED else None

    def leaks(self, text: str) -> list[tuple[int, float, float, int, int]]:
        """Item, best score, share repeated, and first and last word of its passage, for each leaked item."""
        words = words_of(text)
        if len(words) < 2 or not len(self.terms):
            return []
        pairs = self.pairs(self._numbers(words))
        terms = np.minimum(np.searchsorted(self.terms, pairs), len(self.terms) - 1)
        terms[self.terms[terms] != pairs] = -1
        possible = np.concatenate([[0.0], np.cumsum(self.most[terms])])
        starts = np.arange(0, max(1, len(words) - PASSAGE + STRIDE), STRIDE)
        ends = np.minimum(starts + PASSAGE, len(terms))
        best: dict[int, tuple[float, float, int, int]] = {}
        judged: dict[tuple[int, int], float | None] = {}
        for start, end in zip(*(x[possible[ends] - possible[starts] >= RETRIEVED - 1e-9].tolist() for x in (starts, ends))):
            query = sorted(set(terms[start:end].tolist()) - {-1})
            if self.most[query].sum() < RETRIEVED:
                continue
            for part, score in self.retrieve(query):
                number = self.item_of[part]
                item = words_of(self.texts[number])
                # An item may begin before the passage or end after it.  Passages within a long item are judged together.
                reach = len(item)
                first = start if reach <= PASSAGE else start // reach * reach
                if (number, first) not in judged:
                    last = end if reach <= PASSAGE else first + reach + PASSAGE
                    judged[number, first] = self._repeated(item, words[max(0, first - reach) : last + reach])
                repeated = judged[number, first]
                if repeated is not None and score > best.get(number, (0.0,))[0]:
                    best[number] = (score, repeated, start, end - 1)
        return [(self.ids[number], *rest) for number, rest in sorted(best.items())]


@dataclass
class BenchmarkPart:
    """Items that are searched together; a worker indexes them once for all its tasks."""

    items: list[tuple[int, str]]
    repeated: dict[str, int]
    total: int
    mean: float

    @cached_property
    def index(self) -> BenchmarkIndex:
        return BenchmarkIndex(self.items, self.repeated, self.total, self.mean)


def benchmark_parts(benchmark: DataFrame, most_items: int) -> Iterator[BenchmarkPart]:
    """``benchmark`` in parts of about ``most_items`` items, with the pair counts of all items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [words_of(text) for text in texts_of(batch["text"])]
            pairs = [sorted({" ".join(pair) for pair in zip(held, held[1:])}) for held in words]
            columns = [*batch.columns, pa.array(map(len, words), pa.int64()), pa.array(pairs, pa.list_(pa.string()))]
            yield pa.record_batch(columns, ["item_id", "text", "part", "n_words", "pairs"])

    rows = benchmark.select("item_id", "text").where("text IS NOT NULL")
    parts = max(1, -(-rows.count() // most_items))
    dealt = rows.select(F.col("item_id").cast("long"), "text", (F.monotonically_increasing_id() % parts).alias("part"))
    schema = "item_id long, text string, part long, n_words long, pairs array<string>"
    items = stored(dealt.mapInArrow(cut, schema).where("n_words > 0"), "benchmark-items")
    total, mean = items.agg(F.count("*"), F.coalesce(F.avg(F.col("n_words") - 1), F.lit(0.0))).first()
    by_pair = items.select("part", F.explode("pairs").alias("pair")).groupBy("pair")
    repeated = stored(by_pair.agg(F.count("*").alias("n"), F.collect_set("part").alias("parts")).where("n > 1"), "benchmark-pairs")
    for part in range(parts):
        held = items.where(F.col("part") == part).select("item_id", "text").collect()
        counts = repeated.where(F.array_contains("parts", F.lit(part).cast("long"))).select("pair", "n").collect()
        yield BenchmarkPart([tuple(row) for row in held], dict(map(tuple, counts)), total, mean)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, most_items: int = 100_000) -> DataFrame:
    """One row per document and benchmark item that it repeats.

    Columns: ``doc_id``, ``item_id``, ``score`` (BM25 as a share of the
    item's own), ``repeated`` (share of word runs), ``first_word`` and
    ``last_word`` of the best passage.  Null and empty texts and items
    match nothing, nor do items of a single word; repeated items are each
    reported.  An index goes to every task, so a larger benchmark is
    searched in parts of about ``most_items`` items, each against all
    documents; the rows are the same for any size of the parts.
    """
    names = ["doc_id", "item_id", "score", "repeated", "first_word", "last_word"]
    schema = "doc_id long, item_id long, score double, repeated double, first_word long, last_word long"
    context = documents.sparkSession.sparkContext

    def search(part: BenchmarkPart) -> DataFrame:
        shared = context.broadcast(part)

        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value.index
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
            for batch in batches:
                found = [
                    (doc, *leak)
                    for doc, text in zip(batch["doc_id"].to_pylist(), texts_of(batch["text"]))
                    for leak in index.leaks(text or "")
                ]
                columns = zip(*found) if found else [[]] * len(kinds)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        return documents.select("doc_id", "text").mapInArrow(leaks, schema)

    return reduce(DataFrame.union, map(search, benchmark_parts(benchmark, most_items)))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items repeated by any document."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
