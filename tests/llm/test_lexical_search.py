"""The ranked search against a plain statement of its formula."""

import math
import random
import re
from collections import Counter

from biblioflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = "the of Cat dog tree é日 x1 rain Sun moon fish".split()


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(documents, items, listed):
    """Every document scored for every item, one by one."""
    bags = {i: Counter(_terms(text)) for i, text in documents}
    lengths = {i: sum(bag.values()) for i, bag in bags.items()}
    n, total = sum(1 for size in lengths.values() if size), sum(lengths.values())
    df = Counter(term for bag in bags.values() for term in bag)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags.items():
            factor = 25 + (75 * lengths[doc_id] * n) // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * factor))
                for t in _terms(text) if bag[t]
            )
            scores.append((-score, doc_id))
        rows += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:listed], 1) if s < 0]
    return sorted(rows)


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SCORE_CELLS", 50)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 60)
    draw = random.Random(4)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(1, 12))) for _ in range(120)]
    texts += [texts[3]] * 30 + [None, "", " ,;\x00", "İK ſ cat dog", "cat " * 5000]
    documents = list(enumerate(texts))
    draw.shuffle(documents)
    items = [(i, " - ".join(draw.choices(WORDS, k=4))) for i in range(12)] + [(12, None), (13, "?"), (14, "absent"), (15, "cat cat dog")]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], "doc_id long, text string, score int, bag string").repartition(5)
    asked = spark.createDataFrame([(i, t, 0) for i, t in items + items[:2]], "item_id long, text string, rank int")
    found = sorted(tuple(r) for r in lexical_search.rank_documents(frame, asked).collect())
    assert found == _expected(documents, items, 10)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "cat")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert lexical_search.rank_documents(documents.limit(0), items).count() == 0
    assert lexical_search.rank_documents(documents, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.rank_documents(documents, items).collect()] == [(1, 1, 1)]
