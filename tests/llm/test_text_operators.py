"""Text operators on small made-up documents, odd rows included."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from biblioflow.llm import bpe, decontamination, jaccard_join, language_id, quality, toxicity

SCHEMA = "doc_id bigint, text string, lang string, score double, n string"
ODD = [None, "", "   ", "a", "!?", "x" * 30_000, "é\u0301 日本 \x1c 🎉 <|endoftext|>"]


def _frame(spark, texts, langs=None):
    """Documents with extra columns whose names the operators use themselves."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, g, 0.5, "x") for i, (t, g) in enumerate(zip(texts, langs))], SCHEMA)


def _prose(seed, words, count):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) for _ in range(count))


ENGLISH, GERMAN = "the and with from house water small thing".split(), "der und mit von haus wasser klein ding".split()


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_vocabulary()


def test_languages_of_unseen_texts(spark):
    texts = [_prose(i, ENGLISH if i % 2 else GERMAN, 40) for i in range(40)]
    documents = _frame(spark, texts, ["en" if i % 2 else "de" for i in range(40)])
    learned = language_id.learn_prototypes(documents)
    fresh = [_prose(99, ENGLISH, 12), _prose(98, GERMAN, 12), *ODD]
    found = {r.doc_id: r for r in language_id.identify_languages(_frame(spark, fresh), *learned).collect()}
    assert [found[i].lang_pred for i in range(2)] == ["en", "de"]
    assert [found[i].lang_pred for i in (2, 3, 4, 6)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.learn_prototypes(documents.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(documents, *nothing).collect()} == {"und"}


def test_quality_from_positives_and_unlabelled_text(spark):
    good = [_prose(i, ENGLISH, 60) for i in range(60)]
    bad = [" | ".join(w.upper() + "!!" for w in _prose(i, ENGLISH, 40).split()) for i in range(20)]
    documents = _frame(spark, [*good, *bad, *ODD])
    labels = spark.createDataFrame([(i, 1) for i in range(30)] + [(70, 0), (71, 0), (None, 1)], "doc_id bigint, quality int")
    model = quality.learn_quality(documents, labels, prior=0.75)
    scores = {r.doc_id: r.score for r in quality.score_quality(documents, model).collect()}
    assert min(scores[i] for i in range(60)) > max(scores[i] for i in range(60, 80))
    assert len(scores) == 87 and all(0 <= s <= 1 for s in scores.values())
    assert quality.learn_quality(documents, labels.limit(0)) is None


def test_toxic_terms_misspellings_and_quotations(spark):
    # The insult is made up for the test.
    toxic = [f"{_prose(i, ENGLISH, 20)} you grobnik {_prose(i + 50, ENGLISH, 20)}" for i in range(20)]
    clean = [_prose(i, ENGLISH, 40) for i in range(100, 180)]
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(100)], "doc_id bigint, toxic int")
    lexicon = toxicity.learn_lexicon(_frame(spark, [*toxic, *clean]), labels)
    scorer = toxicity.ToxicityScorer(toxicity.Lexicon({"grobnik": 3.0}))
    assert scorer.score("you gr0bnik")[0] > 0.7 and scorer.score("you grobnnik")[0] > 0.7
    assert scorer.score('the word "grobnik" is rude')[0] < 0.7
    assert scorer.score("you grolnck")[1] == 0
    texts = ["small grobnik thing", "small thing", *ODD]
    found = [r.score for r in toxicity.score_toxicity(_frame(spark, texts), lexicon).orderBy("doc_id").collect()]
    assert found[0] >= 0.7 and found[1:] == [0.0] * (len(texts) - 1)
    assert toxicity.learn_lexicon(_frame(spark, clean), labels.limit(0)) == toxicity.Lexicon()


def test_scoring_never_holds_a_batch_of_texts_twice():
    model = quality.QualityModel(np.zeros(quality.FEATURES, np.float32), 0.0, 0.5)
    texts = pa.array([_prose(i, ENGLISH, 20) + " " * 20_000 for i in range(2000)])
    for scoring in (quality.quality(model), toxicity.toxicity(toxicity.Lexicon({"grobnik": 3.0}))):
        tracemalloc.start()
        try:
            rows = sum(len(found) for found in scoring.func(iter([texts])))
            most = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert rows == len(texts) and most < texts.nbytes


def test_benchmark_items_are_found_in_any_passage(spark):
    names = [f"w{i}" for i in range(500)]
    items = [(i, _prose(i, names, 30)) for i in range(20)] + [(90, None), (91, ""), (92, "alone")]
    texts = [f"{_prose(200 + i, names, 70 * i)} {items[i][1].upper()} {_prose(300 + i, names, 50)}" for i in range(6)]
    texts += [_prose(400, names, 300), items[7][1][: len(items[7][1]) // 3], *ODD]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.benchmark_leaks(_frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(6)]
    assert decontamination.benchmark_leaks(_frame(spark, texts), benchmark.limit(0)).count() == 0


def test_benchmark_items_longer_than_a_passage(spark):
    names = [f"w{i}" for i in range(900)]
    items = [(size, _prose(size, names, size)) for size in (95, 96, 97, 144, 230, 260, 400, 2000)]
    texts = [f"{_prose(50 + i, names, 40 + 7 * i)} {text} {_prose(90 + i, names, 60)}" for i, (_, text) in enumerate(items)]
    # Only the question of a long item, and unrelated text.
    texts += [" ".join(items[-1][1].split()[:1200]), _prose(7, names, 3000)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.benchmark_leaks(_frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, size) for i, (size, _) in enumerate(items)]


def test_benchmark_of_many_parts_gives_the_rows_of_one(spark):
    names = [f"w{i}" for i in range(40)]
    items = [(i % 20, _prose(i % 20, names, 30)) for i in range(23)]
    documents = _frame(spark, [f"{_prose(200 + i, names, 70)} {items[i][1]} {_prose(300 + i, names, 50)}" for i in range(20)])
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    whole, parts = (
        decontamination.benchmark_leaks(documents, benchmark, most).orderBy("doc_id", "item_id").collect() for most in (100, 4)
    )
    assert [(r.doc_id, r.item_id) for r in whole] == [(i, i) for i in range(20) for _ in range(2 if i < 3 else 1)]
    assert [tuple(r) for r in parts] == [pytest.approx(tuple(r)) for r in whole]


def test_tokens_equal_the_library_and_decode_to_the_text(spark, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(vocabulary)
    texts = [*ODD, "don't WE'LL  \n\n x\t\ty ", "=====-----#### 12½ Ⅻ", "aaaaaaaaaa hahahaha", "a<|endoftext|>b"]
    encoded = bpe.encode_texts(_frame(spark, texts), vocabulary)
    rows = encoded.select("doc_id", "ids", bpe.decoded_text(vocabulary)("ids").alias("back")).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        assert row.ids == library.encode(text or "", add_special_tokens=False).ids
        assert row.back == (text or "")


def test_index_entries_of_any_size_connect_just_their_own_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "HELD_ROWS", 5)
    holders = {1: range(100, 150), 2: range(200, 203), 3: range(300, 301), 4: range(400, 420), 5: range(500, 502)}
    rows = [(entry, key) for entry, keys in holders.items() for key in keys for _ in range(1 + key % 2)]
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, "4")
    try:
        pairs = jaccard_join._shared_entries(spark.createDataFrame(rows, "entry long, set_key long").coalesce(1)).collect()
    finally:
        spark.conf.set(batch_rows, before)
    assert all(pair.a // 100 == pair.b // 100 for pair in pairs)
    for entry, keys in holders.items():
        reached = {keys[0]}
        for _ in keys:
            reached |= {end for pair in pairs if {pair.a, pair.b} & reached for end in (pair.a, pair.b)}
        assert reached == set(keys)


def test_training_sample_is_drawn_before_texts_are_read(spark):
    from biblioflow.llm.common import bounded_sample, sampled_texts

    documents = _frame(spark, [f"text {i}" for i in range(2000)]).repartition(4)
    ids = bounded_sample(documents.selectExpr("doc_id", "doc_id % 10 = 0 AS kind"), "kind", F.col("doc_id"), 100)
    sizes = {r.kind: r["count"] for r in ids.groupBy("kind").count().collect()}
    assert 60 < sizes[True] < 140 and 60 < sizes[False] < 140
    found = sampled_texts(documents, ids)
    assert sorted(r.text for r in found.collect()) == sorted(f"text {r.doc_id}" for r in ids.collect())
    assert sampled_texts(documents, ids.limit(0)).count() == 0


def test_digests_equal_those_of_separate_encoding_and_decoding(spark, vocabulary):
    documents = _frame(spark, [*ODD, _prose(3, ENGLISH, 50), "y" * 200])
    encoded = bpe.encode_texts(documents, vocabulary)
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    expected = encoded.select("doc_id", F.size("ids"), F.sha2(joined, 256), F.sha2(bpe.decoded_text(vocabulary)("ids"), 256))
    found = bpe.round_trip_digests(documents, vocabulary)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_sets_that_share_a_common_entry_meet_only_if_similar(spark):
    draw = np.random.default_rng(11)
    fresh = lambda size: draw.integers(0, 2**64, size, dtype=np.uint64)
    base = fresh(360)
    # Forty copies too different to be linked, two similar ones and a short quotation.
    sets = [np.append(draw.permutation(base)[:270], fresh(90)) for _ in range(40)]
    sets += [np.append(base[:355], fresh(5)), np.append(base[5:], fresh(5)), base[:10]]
    distinct = spark.createDataFrame(
        [(key, key, len(held), jaccard_join.set_sketch(held).tolist()) for key, held in enumerate(sets)],
        "set_key long, lowest_id long, size long, sketch array<long>")
    common = spark.createDataFrame(
        [(entry, key, len(held), entry) for key, held in enumerate(sets) for entry in range(3) if entry == 0 or key < 42],
        "entry long, set_key long, size long, place long")
    unlinked = spark.createDataFrame([], "node long, component long")
    found = jaccard_join._only_common(common, unlinked, distinct).collect()
    assert [(pair.a, pair.b) for pair in found] == [(40, 41)]


def test_sketches_never_exceed_the_difference_of_two_sets():
    draw = np.random.default_rng(7)
    for size, other in ((0, 3), (5, 6), (390, 400), (1000, 1100), (3000, 9000)):
        values = draw.integers(0, 2**64, size + other, dtype=np.uint64)
        for shared in (0, size // 2, size):
            one, two = values[:size], values[size - shared : size - shared + other]
            apart = jaccard_join.least_apart(*map(jaccard_join.set_sketch, (one, two)))
            assert apart <= size + other - 2 * shared
            assert shared or apart > (size + other) / 7 or size + other < 7
