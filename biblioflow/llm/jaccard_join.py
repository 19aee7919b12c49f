"""Exact similarity join of documents on sets of word shingles.

Two sets of similarity 3/4 or more share most of their shingles, so any
choice of more shingles than they may differ in holds a shared one.  Each
shingle is a segment of the universe; a set is indexed by its cheapest
segments, those that the fewest documents hold, and by no more of them than
it takes to meet every partner.  The order of cost is the same for all sets,
hence two similar sets meet at the first shingle that they share.  Its place
in both sets bounds how much they can have in common, which rules out most
other pairs.  The smallest sets are indexed whole, with each one-deletion
neighbour.  A short sketch of each set, which parts of the universe hold an
odd number of its shingles, tells the least number of shingles that two sets
differ in; most dissimilar pairs go by that.  The others are then verified on
their full sets: first each set with the one it shares most entries with, then
all pairs still unconnected.

An index entry shared by more than a few sets does not form all pairs:
its sets are compared with the one in which the fewest cheaper shingles
precede it, as that is closest to what they all copy.  Sets that no links
connect after that are looked up once more by these entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from biblioflow.config import broadcast_if_small
from biblioflow.llm.common import stored, texts_of
from biblioflow.llm.components import connected_components
from biblioflow.sources.tables import read_table

SHINGLE_WORDS = 5
#: Similarity from which two documents are linked, in hundredths.
SIMILAR = 75
#: Sets per index entry that are compared pair by pair.
FEW = 8
#: Rounds in which each set is compared with its closest open partner only.
CLOSEST_ROUNDS = 3
#: Sets of at most this size are indexed by their one-deletion neighbours.
SMALLEST = 5
#: Documents read together that make a shingle common, and common shingles whose cost is known.
COMMON, KNOWN = 3, 200_000
#: Least 64-bit numbers in a set's sketch.
SKETCH = 16
#: Rows of one index entry, or shingles of several documents, held at once.
HELD_ROWS = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled, so that sums and ranges of them are even."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; words are runs without ASCII white space, A-Z in lower case."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def shingles(text: str | None) -> np.ndarray:
    """The document's set: sorted distinct hashes of its runs of five words, or of all its words if fewer."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    runs = np.full(len(words) - width + 1, np.uint64(width))
    for place in range(width):
        runs = runs * _STEP + words[place : len(words) - width + 1 + place]
    return np.unique(mixed(runs))


def index_entries(hashes: np.ndarray, common: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The set's index entries, and how many cheaper shingles of the set precede each.

    ``common`` are shingles in order, ``cost`` says how common each is; all
    others are cheaper.  Sets of one or two shingles have only equal partners.
    """
    size = len(hashes)
    entries, places = [hashes[:0]], [np.zeros(0, dtype=np.int64)]
    if 2 < size <= SMALLEST + 1:
        values = mixed(hashes + _STEP)
        total = values.sum(dtype=np.uint64)
        entries.append(mixed(np.append(total - values, total)))
        places.append(np.zeros(size + 1, dtype=np.int64))
    if size > SMALLEST:
        needed = size - -(-size * SIMILAR // 100) + 1
        known = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        order = np.argsort(np.where(common[known] == hashes, cost[known], 0), kind="stable") if len(common) else np.arange(size)
        entries.append(hashes[order[:needed]])
        places.append(np.arange(needed))
    return np.concatenate(entries), np.concatenate(places)


def may_be_similar(size_a, place_a, size_b, place_b):
    """Whether two sets whose first shared shingle has these places can be similar; for numbers, arrays or columns."""
    least = SIMILAR * (size_a + size_b)
    return ((100 + SIMILAR) * (size_a - place_a) >= least) & ((100 + SIMILAR) * (size_b - place_b) >= least)


def _set_key(hashes: np.ndarray) -> int:
    return int(mixed(hashes * _BASE + np.uint64(len(hashes))).sum(dtype=np.uint64).astype(np.int64))


def set_sketch(hashes: np.ndarray) -> np.ndarray:
    """A bit for each part of the universe: whether it holds an odd number of the set's shingles.

    There are at least as many parts as shingles, and always a power of two.
    """
    parts = max(64 * SKETCH, 1 << len(hashes).bit_length())
    odd = np.bincount((hashes % np.uint64(parts)).astype(np.int64), minlength=parts) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def least_apart(one: np.ndarray, other: np.ndarray) -> int:
    """A number of shingles that two sets differ in at least, by their sketches."""
    width = min(len(one), len(other))
    one, other = (np.bitwise_xor.reduce(sketch.reshape(-1, width)) for sketch in (one, other))
    return int(np.bitwise_count((one ^ other).view(np.uint64)).sum())


def may_differ(apart, sizes):
    """Whether sets that differ in ``apart`` shingles and have ``sizes`` together can be similar; for arrays or columns."""
    return (100 + SIMILAR) * apart <= (100 - SIMILAR) * sizes


def document_sets(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``sketch`` for each document.

    Some rows also have in ``common`` the shingles that several of the
    documents read before them hold.
    """

    def repeated(held: list[np.ndarray]) -> np.ndarray:
        found, times = np.unique(np.concatenate(held), return_counts=True)
        return found[times >= COMMON].view(np.int64)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches, common, held, size = [], [], [], [], [], 0
            for row, text in enumerate(texts_of(batch["text"]), 1):
                hashes = shingles(text)
                sizes.append(len(hashes))
                keys.append(_set_key(hashes))
                sketches.append(set_sketch(hashes))
                held.append(hashes)
                size += len(hashes)
                full = size > HELD_ROWS or row == len(batch)
                common.append(repeated(held) if full else None)
                if full:
                    held, size = [], 0
            lists = (pa.array(column, pa.list_(pa.int64())) for column in (sketches, common))
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), *lists]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_key", "sketch", "common"])

    schema = "doc_id long, n_shingles long, set_key long, sketch array<long>, common array<long>"
    return documents.select("doc_id", "text").mapInArrow(summarise, schema)


def _costs(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles in order, and how often each was found to be common."""
    times = sets.select(F.explode("common").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
    most = times.orderBy(F.desc("n"), "shingle").limit(KNOWN).toArrow()
    common = most["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    return common[order], most["n"].to_numpy()[order]


def _index(documents: DataFrame, costs: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``entry``, ``set_key``, ``size`` and ``place`` for every index entry of every distinct set of a task."""
    shared = documents.sparkSession.sparkContext.broadcast(costs)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found, held = [], 0
            for text in chain(texts_of(batch["text"]), [None]):
                hashes = shingles(text)
                key = _set_key(hashes)
                if len(hashes) > 2 and key not in seen:
                    seen.add(key)
                    entry, place = index_entries(hashes, *shared.value)
                    found.append(np.stack([entry.view(np.int64), np.full(len(entry), key), np.full(len(entry), len(hashes)), place]))
                    held += len(entry)
                if found and (text is None or held > HELD_ROWS):
                    yield pa.record_batch(list(np.concatenate(found, axis=1)), ["entry", "set_key", "size", "place"])
                    found, held = [], 0

    return documents.select("text").mapInArrow(entries, "entry long, set_key long, size long, place long")


def _shared_entries(index: DataFrame) -> DataFrame:
    """Candidate pairs ``a``, ``b`` of set keys with ``n`` entries they share.

    Where more than a few sets share an entry, each of them is ``b`` once,
    with ``entry``, its ``size`` and ``place``; ``n`` is 0 if it cannot be
    similar to ``a``.  An index without sizes and places rules out no pair.
    """

    def shared(rows: np.ndarray, pivot: np.ndarray | None) -> np.ndarray:
        """The rows whose entry others have too, each once, by entry and place; with a ``pivot``, also all of the first entry."""
        same = rows[0, 1:] == rows[0, :-1]
        kept = np.append(same, False) | np.append(False, same) if rows.size else same
        if pivot is not None:
            kept |= rows[0] == rows[0, :1]
        rows = rows[:, kept]
        rows = rows[:, np.lexsort((rows[1], rows[3], rows[0]))]
        fresh = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))[: rows.shape[1]]
        return rows[:, fresh]

    def pairs_of(rows: np.ndarray, pivot: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if not rows.size:
            return
        entry, key, size, place = rows
        start = np.flatnonzero(np.append(True, entry[1:] != entry[:-1]))
        count = np.diff(np.append(start, len(entry)))
        first, many = np.repeat(rows[:, start], count, axis=1), np.repeat(count > FEW, count)
        if pivot is not None:
            first[:, : count[0]], many[: count[0]] = pivot[:, None], True
        near = [np.zeros((2, 0), dtype=np.int64)]
        for apart in range(1, FEW):
            at = np.flatnonzero((entry[apart:] == entry[:-apart]) & ~many[apart:])
            at = at[may_be_similar(size[at], place[at], size[at + apart], place[at + apart])]
            near.append(np.sort([key[at], key[at + apart]], axis=0))
        few, times = np.unique(np.concatenate(near, axis=1), axis=1, return_counts=True)
        fits = may_be_similar(first[2], first[3], size, place)
        of_many = np.stack([first[1], key, fits, entry, size, place])[:, many]
        of_few = np.stack([few[0], few[1], times, *np.zeros((3, len(times)), dtype=np.int64)])
        rare = np.repeat([False, True], [of_many.shape[1], len(times)])
        columns = np.concatenate([of_many, of_few], axis=1)
        yield pa.record_batch([*map(pa.array, columns[:3]), *(pa.array(column, mask=rare) for column in columns[3:])], ["a", "b", "n", "entry", "size", "place"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, pivot = np.zeros((4, 0), dtype=np.int64), None
        for batch in batches:
            rows = np.concatenate([rows, [column.to_numpy() for column in batch.columns]], axis=1)
            last = int(np.searchsorted(rows[0], rows[0, -1])) if rows.size else 0
            if last:
                yield from pairs_of(shared(rows[:, :last], pivot), pivot)
                rows, pivot = rows[:, last:], None
            elif rows.shape[1] > HELD_ROWS:
                pivot = rows[:, 0] if pivot is None else pivot
                yield from pairs_of(shared(rows[:, :-1], pivot), pivot)
                rows = rows[:, -1:]
        yield from pairs_of(shared(rows, pivot), pivot)

    given = [F.col(name) if name in index.columns else F.lit(default).cast("long").alias(name) for name, default in (("size", 1), ("place", 0))]
    ordered = index.select("entry", "set_key", *given).repartition("entry").sortWithinPartitions("entry", "place")
    return ordered.mapInArrow(pair, "a long, b long, n long, entry long, size long, place long")


def _possible(pairs: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``, ``n``) that the sketches of their sets do not rule out."""

    def sketches(column: pa.Array) -> list[np.ndarray]:
        return np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.array([least_apart(x, y) for x, y in zip(sketches(batch["of_a"]), sketches(batch["of_b"]))] if len(batch) else [])
            fits = may_differ(apart, batch["sizes"].to_numpy())
            yield batch.select(["a", "b", "n"]).filter(pa.array(fits, pa.bool_()))

    of_a, of_b = (distinct_sets.select(F.col("set_key").alias(end), F.col("size").alias(f"size_{end}"), F.col("sketch").alias(f"of_{end}")) for end in "ab")
    joined = pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "n", (F.col("size_a") + F.col("size_b")).alias("sizes"), "of_a", "of_b")
    return joined.mapInArrow(check, "a long, b long, n long")


def _verified(documents: DataFrame, distinct_sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose full sets, read again from one document each, are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    chosen = stored(wanted.join(distinct_sets, "set_key").select("set_key", F.col("lowest_id").alias("doc_id")), "candidates")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, shingles(text)) for key, text in zip(batch["set_key"].to_pylist(), texts_of(batch["text"]))]
            found = [(key, hashes) for key, hashes in found if _set_key(hashes) == key]
            keys, elements = [key for key, _ in found], [hashes.view(np.int64) for _, hashes in found]
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(elements, pa.list_(pa.int64()))], ["set_key", "elements"])

    texts = documents.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id").select("set_key", "text")
    elements = stored(texts.mapInArrow(sets, "set_key long, elements array<long>"), "sets")
    left = elements.select(F.col("set_key").alias("a"), F.col("elements").alias("of_a"))
    right = elements.select(F.col("set_key").alias("b"), F.col("elements").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(left, "a").join(right, "b").where(100 * common >= SIMILAR * union).select("a", "b")


def _only_common(common: DataFrame, groups: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Pairs of unconnected sets that could be similar and share an entry that many sets have.

    Of entries with the same holders, as those of a passage that they all
    quote, the cheapest stands for all: it is the first that any two share.
    Two sets that share a run of entries meet only at the first of the run.
    ``n`` is the greater, the closer their sketches are.
    """
    members = common.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    members = members.withColumn("component", F.coalesce("component", "set_key"))
    low, high = F.pmod("set_key", F.lit(1 << 32)), F.shiftrightunsigned("set_key", 32)
    held = members.groupBy("entry").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.min("size").alias("smallest"), F.min("place").alias("place"),
        F.struct(F.count("*"), F.sum(low), F.sum(high)).alias("holders"))
    split = held.where("x <> y").groupBy("holders").agg(F.min_by("entry", "place").alias("entry"), F.min("smallest").alias("smallest"))
    # The smallest partner is no smaller than similar sets can be.
    partner = F.greatest("smallest", F.ceil(F.col("size") * SIMILAR / 100))
    rest = members.join(split, "entry").where(may_be_similar(F.col("size"), F.col("place"), partner, F.lit(0)))
    before = F.lag("entry").over(Window.partitionBy("set_key").orderBy("place", "entry"))
    rest = rest.select("entry", "set_key", "size", "place", "component", before.alias("before"))
    folded = F.transform(F.sequence(F.lit(0), F.lit(SKETCH - 1)), lambda first: F.aggregate(
        F.sequence(first, F.size("sketch") - 1, F.lit(SKETCH)), F.lit(0).cast("long"), lambda bits, at: bits.bitwiseXOR(F.get("sketch", at))))
    rest = stored(rest.join(distinct_sets.select("set_key", folded.alias("sketch")), "set_key"), "undecided")
    one, two = rest.alias("one"), rest.alias("two")
    apart = reduce(add, (F.bit_count(F.get("one.sketch", F.lit(i)).bitwiseXOR(F.get("two.sketch", F.lit(i)))) for i in range(SKETCH)))
    fits = (F.col("one.entry") == F.col("two.entry")) & (F.col("one.component") < F.col("two.component")) & may_be_similar(
        *(F.col(f"{side}.{name}") for side in ("one", "two") for name in ("size", "place")))
    fits &= ~F.col("one.before").eqNullSafe(F.col("two.before")) | F.col("one.before").isNull()
    fits &= may_differ(apart, F.col("one.size") + F.col("two.size"))
    met = one.join(two, fits).select(
        F.least("one.set_key", "two.set_key").alias("a"), F.greatest("one.set_key", "two.set_key").alias("b"), (-apart).cast("long").alias("n"))
    return stored(_possible(met.distinct(), distinct_sets), "late-pairs")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose sets no links connect yet; only those can still change a component."""
    of_a = groups.select(F.col("node").alias("a"), F.col("component").alias("x"))
    of_b = groups.select(F.col("node").alias("b"), F.col("component").alias("y"))
    joined = pairs.join(of_a, "a", "left").join(of_b, "b", "left")
    return stored(joined.where("x IS NULL OR y IS NULL OR x <> y").select("a", "b", "n"), "open-pairs")


def _linked(documents: DataFrame, distinct_sets: DataFrame, pairs: DataFrame, links: DataFrame) -> DataFrame:
    """``links`` and those of ``pairs`` that it takes to connect every similar pair.

    For some rounds each set is compared with one open partner, that with
    most shared entries; what is then still unconnected is compared in full.
    """
    for _ in range(CLOSEST_ROUNDS):
        ends = pairs.select("a", "b", "n").union(pairs.select("b", "a", "n"))
        closest = ends.groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a"))
        closest = stored(closest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "closest-pairs")
        links = stored(links.union(_verified(documents, distinct_sets, closest)), "links")
        pairs = _apart(pairs.join(closest, ["a", "b"], "left_anti"), connected_components(links))
        if pairs.isEmpty():
            return links
    return stored(links.union(_verified(documents, distinct_sets, pairs.select("a", "b"))), "links")


def similar_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  Null, empty and blank texts have no
    shingles and no links; equal sets are always linked.
    """
    sets = stored(document_sets(documents), "document-sets")
    filled = sets.where("n_shingles > 0")
    distinct_sets = stored(filled.groupBy("set_key").agg(
        F.min("doc_id").alias("lowest_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")), "distinct-sets")
    candidates = stored(_shared_entries(_index(documents, _costs(sets))), "shared-entries")

    ends = candidates.where("a <> b AND n > 0").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "n")
    pairs = stored(_possible(ends.groupBy("a", "b").agg(F.sum("n").alias("n")), distinct_sets), "pairs")
    links = _linked(documents, distinct_sets, pairs, pairs.select("a", "b").limit(0))
    common = candidates.where("entry IS NOT NULL").select("entry", F.col("b").alias("set_key"), "size", "place")
    late = _only_common(common, connected_components(links), distinct_sets)
    if not late.isEmpty():
        links = _linked(documents, distinct_sets, late.join(pairs, ["a", "b"], "left_anti"), links)

    name = distinct_sets.select("set_key", "lowest_id")
    edges = links.join(name.select(F.col("set_key").alias("a"), F.col("lowest_id").alias("x")), "a")
    edges = edges.join(name.select(F.col("set_key").alias("b"), F.col("lowest_id").alias("y")), "b")
    groups = connected_components(edges.select(F.col("x").alias("a"), F.col("y").alias("b")))
    classes = name.join(groups, name.lowest_id == groups.node, "left").select("set_key", F.coalesce("component", "lowest_id").alias("component_id"))
    joined = sets.join(classes, (sets.set_key == classes.set_key) & (sets.n_shingles > 0), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole table."""
    return similar_groups(read_table(spark, data_dir, "documents"))
