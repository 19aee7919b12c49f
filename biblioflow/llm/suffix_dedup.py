"""Passages repeated across documents, found by suffix arrays.

A window is a run of 50 bytes within a document.  A byte goes when it lies
in a window that a document with a smaller id holds too.

Documents are gathered into packs of a few megabytes.  Each pack is cut
into pieces: neighbouring windows whose smallest hashed 16-byte string is
the same.  Equal windows have equal smallest strings, so they meet when
pieces are dealt out by that string.  Three passes over the packs follow:

1. count the strings, so that only pieces with a string found in several
   documents move on;
2. deal the pieces to slots of bounded size, build a suffix array of each
   slot's distinct pieces, and let windows that share 50 bytes with their
   neighbour in the array agree on the smallest id that holds them;
3. remove the bytes so covered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.llm.common import stored
from biblioflow.sources.tables import read_table

#: Bytes that make a repeat, and of the strings that deal out the windows.
WINDOW, STRING = 50, 16
#: Text per pack, counted strings per slot, and text per suffix array.
PACK_BYTES, SLOT_STRINGS, SLOT_BYTES = 1 << 22, 1 << 21, 1 << 21
#: Pieces with one string beyond which its windows are dealt out one by one, each by its own hash.
CROWD = 1 << 13
#: Windows in one piece.
PIECE_WINDOWS = 1 << 10
#: Stands for a missing id, after all others.
NO_ID = (1 << 63) - 1


def packed(*arrays: np.ndarray) -> bytes:
    """Whole numbers of equally long arrays, compressed byte plane by byte plane."""
    rows = np.stack([np.asarray(a, dtype=np.int64) for a in arrays])
    planes = np.diff(rows, axis=1, prepend=0).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).reshape(count, -1).cumsum(axis=1)


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number that sorts like them."""
    two = text[:-1].astype(np.uint16) << 8 | text[1:]
    four = two[:-2].astype(np.uint32) << 16 | two[2:]
    return four[:-4].astype(np.uint64) << np.uint64(32) | four[4:]


def mixed(*words: np.ndarray) -> np.ndarray:
    """A 48-bit hash of several words."""
    total = np.zeros_like(words[0])
    for word in words:
        total = (total ^ word) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(16)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Whether each place differs from the one before it in any of the keys; true for the first."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return new


def suffix_order(text: np.ndarray, depth: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of ``text`` in the order of their first ``depth`` bytes or more, and the words at each position.

    Two stages: suffixes smaller than their successor are sorted directly.
    A larger one follows from its successor's place, so one scan over the
    buckets of first bytes, in ascending order, puts the others in place.
    0xFF, which UTF-8 never holds, ends a piece and sorts first.
    """
    size = len(text)
    padded = np.zeros(size + depth + 16, dtype=np.uint8)
    padded[:size] = text + np.uint8(1)
    words = words_at(padded)
    own = padded[: size + 1]
    differs = np.flatnonzero((own[1:] != own[:-1]) | (np.arange(size) == size - 1))
    smaller = np.repeat(own[differs] < own[differs + 1], np.diff(differs, prepend=-1))

    direct = np.flatnonzero(smaller | (own[:size] == 0))
    direct = direct[np.argsort(words[direct])]
    tied = np.arange(len(direct))
    group = np.cumsum(run_starts(words[direct]))
    for at in range(8, depth, 8):
        several = np.bincount(group)[group] > 1
        tied, group = tied[several], group[several]
        key = words[direct[tied] + at]
        order = np.lexsort((key, group))
        direct[tied] = direct[tied][order]
        group = np.cumsum(run_starts(group, key[order]))

    starts = np.searchsorted(own[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if size and own[size - 1]:
        waiting[own[size - 1]].append(np.array([size - 1]))
    ordered = []
    for byte in np.flatnonzero(np.bincount(own[:size], minlength=256)).tolist():
        level = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        bucket = []
        while len(level):
            bucket.append(level)
            before = level[level > 0] - 1
            level = before[own[before] == byte]
        bucket.append(direct[starts[byte] : starts[byte + 1]])
        ordered += bucket
        whole = np.concatenate(bucket)
        before = whole[whole > 0] - 1
        before = before[own[before] > byte]
        first = own[before]
        before = before[np.argsort(first, kind="stable")]
        cuts = np.cumsum(np.bincount(first, minlength=256))
        for other in np.unique(first).tolist():
            waiting[other].append(before[cuts[other - 1] : cuts[other]])
    return np.concatenate(ordered) if ordered else direct, words


def common_prefixes(words: np.ndarray, order: np.ndarray, limit: int = WINDOW) -> np.ndarray:
    """How many first bytes each suffix of ``order`` shares with the one before it, up to ``limit``; 0 for the first."""
    shared = np.zeros(len(order), dtype=np.int64)
    open_ = np.arange(1, len(order))
    for at in range(0, limit, 8):
        other = words[order[open_] + at] ^ words[order[open_ - 1] + at]
        equal = other == 0
        shared[open_[equal]] += 8
        last, other = open_[~equal], other[~equal]
        shared[last] += sum((other >> np.uint64(shift) == 0).astype(np.int64) for shift in range(8, 64, 8))
        open_ = open_[equal]
    return np.minimum(shared, limit)


def earliest_holders(texts: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts in their concatenation, and for each window there the smallest id of a text that holds it."""
    lengths = np.array([len(text) + 1 for text in texts])
    starts = np.cumsum(lengths) - lengths
    joined = np.frombuffer(b"\xff".join([*texts, b""]), dtype=np.uint8)
    holder = np.repeat(ids, lengths)
    whole = np.arange(len(joined)) + WINDOW < np.repeat(starts + lengths, lengths)
    order, words = suffix_order(joined)
    order = order[whole[order]]
    first = np.flatnonzero(common_prefixes(words, order) < WINDOW)
    earliest = np.full(len(joined), NO_ID)
    earliest[order] = np.repeat(np.minimum.reduceat(holder[order], first), np.diff(first, append=len(order)))
    return starts, earliest


def dealt(keys: np.ndarray, slots: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each slot that some of ``keys`` fall into, with the places of these, in order."""
    slot = (keys % np.uint64(slots)).astype(np.int64)
    order = np.argsort(slot, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(slot[order])) + 1):
        if len(part):
            yield int(slot[part[0]]), part


class Pack:
    """Some whole documents in the order of their ids."""

    def __init__(self, row):
        self.text = zstandard.decompress(row.text) if row.text else b""
        self.ids, self.ends = unpacked(row.documents, 2)
        self.begins = np.append(0, self.ends[:-1])

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The id of the document at each position."""
        return self.ids[np.searchsorted(self.ends, positions, side="right")]


class Pieces:
    """The windows of a pack: runs with one smallest string, each with its start, number of windows and that string's hash."""

    def __init__(self, pack: Pack):
        size = len(pack.text)
        padded = np.zeros(size + 2 * WINDOW + 8, dtype=np.uint8)
        padded[:size] = np.frombuffer(pack.text, dtype=np.uint8)
        self.pack, self.words = pack, words_at(padded)
        least = mixed(self.words[:-8], self.words[8:])
        span, wanted = 1, WINDOW - STRING + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        begins = np.zeros(size, dtype=bool)
        for start, end in zip(pack.begins.tolist(), pack.ends.tolist()):
            begins[start : max(start, end - WINDOW + 1)] = True
        stops = begins.copy()
        joined = begins[1:] & begins[:-1] & (least[1:size] == least[: max(0, size - 1)])
        begins[1:] &= ~joined
        stops[:-1] &= ~joined
        self.starts = np.flatnonzero(begins)
        self.windows = np.flatnonzero(stops) - self.starts + 1
        self.keys = least[self.starts]

    def strings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct strings in order, each with its number of pieces and whether several ids hold it."""
        order = np.argsort(self.keys, kind="stable")
        keys, owner = self.keys[order], self.pack.owner(self.starts[order])
        first = np.flatnonzero(run_starts(keys))
        if len(first) == 0:
            return keys, first, first
        several = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)
        return keys[first], np.diff(first, append=len(keys)), several

    def cut(self, chosen: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, windows and keys of the chosen pieces, cut to at most ``most`` windows each."""
        starts, windows, keys = self.starts[chosen], self.windows[chosen], self.keys[chosen]
        parts = -(-windows // most)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        return np.repeat(starts, parts) + nth * most, np.minimum(most, np.repeat(windows, parts) - nth * most), np.repeat(keys, parts)


def pack_documents(documents: DataFrame) -> DataFrame:
    """``pack``, compressed ``text`` and ``documents`` (ids and where each ends), some megabytes a row."""

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def pack() -> pa.RecordBatch:
            held.sort(key=lambda row: row[0])
            documents = packed([doc_id for doc_id, _ in held], np.cumsum([len(text) for _, text in held]))
            text = zstandard.compress(b"".join(text for _, text in held), 1)
            return pa.record_batch([pa.array([number]), pa.array([documents]), pa.array([text])], ["pack", "documents", "text"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_id = doc_id.as_py()
                held.append((NO_ID if doc_id is None else doc_id, text.as_py() or b""))
                size += len(held[-1][1])
                if size >= PACK_BYTES:
                    yield pack()
                    number, held, size = number + 1, [], 0
        if held:
            yield pack()

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(packs, "pack long, documents binary, text binary")


def mark_strings(packs: DataFrame, slots: int) -> DataFrame:
    """For each ``pack`` and ``slot`` the ``marks`` of its strings: 0 for one id, 1 for several, 2 for a crowd.

    ``pieces`` counts the pieces of the pack whose strings several ids hold.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                strings = np.stack([column.astype(np.int64) for column in Pieces(Pack(row)).strings()])
                rows = [(row.pack, slot, packed(*strings[:, part])) for slot, part in dealt(strings[0].astype(np.uint64), slots)]
                yield pd.DataFrame(rows, columns=["pack", "slot", "strings"])

    def mark(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [unpacked(data, 3) for data in frame["strings"]]
        keys, pieces, several = np.concatenate(parts, axis=1)
        _, number, holders = np.unique(keys, return_inverse=True, return_counts=True)
        shared = np.bincount(number, several) + holders > 1
        marks = np.where(shared, np.where(np.bincount(number, pieces) > CROWD, 2, 1), 0)[number].astype(np.uint8)
        cuts = np.cumsum([part.shape[1] for part in parts])[:-1]
        return pd.DataFrame({
            "pack": frame["pack"],
            "slot": frame["slot"],
            "marks": [zstandard.compress(own.tobytes(), 1) for own in np.split(marks, cuts)],
            "pieces": [int(own.sum()) for own in np.split(pieces * (marks > 0), cuts)],
        })

    counted = packs.mapInPandas(count, "pack long, slot long, strings binary")
    return counted.groupBy("slot").applyInPandas(mark, "pack long, slot long, marks binary, pieces long")


def deal_pieces(packs: DataFrame, marks: DataFrame, string_slots: int, slots: int) -> DataFrame:
    """Pieces that may repeat, dealt to ``slot``: ``places`` (start, windows, id) and their ``texts``.

    A piece that an earlier document of the same pack holds too is known to
    go; such parts come without texts, as ranges of bytes.
    """

    def deal(found: pd.DataFrame, marked: pd.DataFrame) -> pd.DataFrame:
        row = next(found.itertuples())
        pack = Pack(row)
        pieces = Pieces(pack)
        strings, mark = pieces.strings()[0], dict(zip(marked["slot"], marked["marks"]))
        marks = np.zeros(len(strings), dtype=np.uint8)
        for slot, part in dealt(strings, string_slots):
            marks[part] = np.frombuffer(zstandard.decompress(mark[slot]), dtype=np.uint8)
        of_piece = marks[np.searchsorted(strings, pieces.keys)]
        usual, crowd = pieces.cut(of_piece == 1, PIECE_WINDOWS), pieces.cut(of_piece == 2, 1)
        whole = mixed(*(pieces.words[crowd[0] + at] for at in (*range(0, WINDOW - 8, 8), WINDOW - 8)))
        starts, windows, keys = (np.concatenate(both) for both in zip(usual, (*crowd[:2], whole)))
        order = np.argsort(starts)
        starts, windows, keys = starts[order], windows[order], keys[order]
        ends = starts + windows + WINDOW - 1
        texts = [pack.text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        seen: dict[bytes, int] = {}
        first = np.array([seen.setdefault(text, i) for i, text in enumerate(texts)], dtype=np.int64)
        owner = pack.owner(starts)
        later = owner > owner[first]
        rows = []
        if later.any():
            begins, reach = starts[later], np.maximum.accumulate(ends[later])
            new = np.append(True, begins[1:] > reach[:-1])
            rows.append((row.pack % slots, row.pack, packed(begins[new], reach[np.append(new[1:], True)]), None))
        asked = np.flatnonzero(~later)
        for slot, part in dealt(keys[asked], slots):
            own = asked[part]
            rows.append((slot, row.pack, packed(starts[own], windows[own], owner[own]), zstandard.compress(b"".join(texts[i] for i in own.tolist()), 1)))
        return pd.DataFrame(rows, columns=["slot", "pack", "places", "texts"])

    return packs.groupBy("pack").cogroup(marks.groupBy("pack")).applyInPandas(deal, "slot long, pack long, places binary, texts binary")


def repeated_ranges(pieces: DataFrame) -> DataFrame:
    """``ranges`` of bytes (start and end) of each ``pack`` that lie in windows of documents with smaller ids."""

    def find(frame: pd.DataFrame) -> pd.DataFrame:
        rows, asked, seen, holders = [], [], {}, []
        for row in frame.itertuples():
            if row.texts is None:
                rows.append((row.pack, row.places))
                continue
            starts, windows, owner = unpacked(row.places, 3)
            text, ends = zstandard.decompress(row.texts), np.cumsum(windows + WINDOW - 1)
            number = np.array([seen.setdefault(text[a:b], len(seen)) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())])
            asked.append((row.pack, number, starts, windows, owner))
        if asked:
            holders = np.full(len(seen), NO_ID)
            for _, number, _, _, owner in asked:
                np.minimum.at(holders, number, owner)
            begins, earliest = earliest_holders(list(seen), holders)
        for pack, number, starts, windows, owner in asked:
            piece = np.repeat(np.arange(len(number)), windows)
            nth = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
            goes = np.flatnonzero(earliest[begins[number][piece] + nth] < owner[piece])
            if len(goes):
                place = starts[piece[goes]] + nth[goes]
                new = np.append(True, np.diff(place) != 1)
                rows.append((pack, packed(place[new], place[np.append(new[1:], True)] + WINDOW)))
        return pd.DataFrame(rows, columns=["pack", "ranges"])

    return pieces.groupBy("slot").applyInPandas(find, "pack long, ranges binary")


def without_ranges(packs: DataFrame, ranges: DataFrame) -> DataFrame:
    """``doc_id``, what is ``kept`` of each document, and where the removed spans start and end."""

    def keep(found: pd.DataFrame, removed: pd.DataFrame) -> pd.DataFrame:
        pack = Pack(next(found.itertuples()))
        text = np.frombuffer(pack.text, dtype=np.uint8)
        depth = np.zeros(len(text) + 1, dtype=np.int32)
        for data in removed["ranges"]:
            starts, ends = unpacked(data, 2)
            np.add.at(depth, starts, 1)
            np.add.at(depth, ends, -1)
        gone, rows = np.cumsum(depth[:-1]) > 0, []
        for doc_id, start, end in zip(pack.ids.tolist(), pack.begins.tolist(), pack.ends.tolist()):
            own = gone[start:end]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
            rows.append((None if doc_id == NO_ID else doc_id, text[start:end][~own].tobytes(), edges[::2].tolist(), edges[1::2].tolist()))
        frame = pd.DataFrame(rows, columns=["doc_id", "kept", "starts", "ends"])
        return frame.astype({"doc_id": "Int64"})

    schema = "doc_id long, kept binary, starts array<long>, ends array<long>"
    return packs.groupBy("pack").cogroup(ranges.groupBy("pack")).applyInPandas(keep, schema)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` bytes, and ``starts`` and ``ends`` of the removed spans of every document.

    ``documents`` holds ``doc_id`` and ``text``; other columns are left
    alone.  A null text is empty, and texts below 50 bytes stay whole.
    Rows with one id are one document in this: they remove nothing from
    each other.  Rows without an id come after all others.  A cut may fall
    inside a character, so the kept text is binary.
    """
    packs = stored(pack_documents(documents), "packs")
    count = packs.count()
    string_slots = count * PACK_BYTES // (SLOT_STRINGS * (WINDOW - STRING) // 2) + 1
    marks = stored(mark_strings(packs, string_slots), "marks")
    pieces = marks.agg(F.coalesce(F.sum("pieces"), F.lit(0))).first()[0]
    slots = pieces * (WINDOW + (WINDOW - STRING) // 2) // SLOT_BYTES + 1
    return without_ranges(packs, repeated_ranges(deal_pieces(packs, marks, string_slots, slots)))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digests of all documents without the passages that earlier ones hold."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda total, n: total + n)
    return kept.select(
        "doc_id",
        (F.length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
