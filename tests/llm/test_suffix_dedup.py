"""Repeated passages against a search over every window, and suffix arrays against plain sorting."""

import random

import numpy as np
import pytest

from biblioflow.llm import suffix_dedup

WINDOW = suffix_dedup.WINDOW


def _expected(documents):
    """What each document keeps, by looking up all windows of the documents before it."""
    found, before, same = {}, {}, {}
    for doc_id, text in documents:
        data = (text or "").encode()
        for i in range(len(data) - WINDOW + 1):
            before[data[i : i + WINDOW]] = min(doc_id, before.get(data[i : i + WINDOW], doc_id))
    for doc_id, text in documents:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - WINDOW + 1):
            if before[data[i : i + WINDOW]] < doc_id:
                gone[i : i + WINDOW] = [True] * WINDOW
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found[doc_id] = (kept, spans)
    return found


@pytest.mark.parametrize("letters", ["ab", "a", "abcdefgh é日", "\x00a"])
def test_suffix_array_equals_plain_sorting(letters):
    draw = random.Random(5)
    for size in (0, 1, 2, 7, 300):
        data = "".join(draw.choices(letters, k=size)).encode()
        order, words = suffix_dedup.suffix_order(np.frombuffer(data, dtype=np.uint8), 50)
        prefixes = [data[i : i + 50] for i in order.tolist()]
        assert sorted(order.tolist()) == list(range(len(data))) and prefixes == sorted(prefixes)
        shared = suffix_dedup.common_prefixes(words, order, 50).tolist()
        for one, other, length in zip(prefixes, prefixes[1:], shared[1:]):
            assert one[:length] == other[:length] and (length == 50 or one[length : length + 1] != other[length : length + 1])


@pytest.mark.parametrize("crowd", [1 << 13, 3])
def test_repeats_equal_a_search_over_every_window(spark, monkeypatch, crowd):
    for name, value in {"PACK_BYTES": 3000, "SLOT_BYTES": 4000, "SLOT_STRINGS": 100, "CROWD": crowd, "PIECE_WINDOWS": 40}.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    draw = random.Random(11)
    prose = lambda size: "".join(draw.choices("abcdefg é", k=size))
    passage, line = prose(130), prose(50)
    texts = [prose(draw.randint(0, 400)) for _ in range(60)]
    texts += [prose(30) + passage + prose(40) for _ in range(25)] + [texts[7]] * 12 + [prose(9) + line[: 49 + i % 2] + prose(9) for i in range(6)]
    texts += [t[:100] + "X" + t[101:] for t in texts[:20]] + [passage * 3, "z" * 3000, "z" * 51, "z" * 49, None, "", "\x00" * 80, "\x00" * 90]
    documents = list(enumerate(texts))
    draw.shuffle(documents)
    frame = spark.createDataFrame([(i * 3 - 50, t, "x") for i, t in documents], "doc_id long, text string, pack string").repartition(5)
    found = {r.doc_id: (bytes(r.kept), len(r.starts)) for r in suffix_dedup.remove_repeats(frame).collect()}
    assert found == _expected([(i * 3 - 50, t) for i, t in documents])


def test_missing_and_repeated_ids_and_empty_tables(spark):
    text = "".join(random.Random(2).choices("abcdef ", k=90))
    frame = spark.createDataFrame([(4, text), (4, text), (None, text), (5, text[:49])], "doc_id long, text string")
    found = sorted((r.doc_id is None, r.doc_id, bytes(r.kept)) for r in suffix_dedup.remove_repeats(frame).collect())
    assert found == [(False, 4, text.encode()), (False, 4, text.encode()), (False, 5, text[:49].encode()), (True, None, b"")]
    assert suffix_dedup.remove_repeats(frame.limit(0)).count() == 0
