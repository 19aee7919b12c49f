"""Suggestions, waiting times, forecasts and authors against plain-Python statements of their rules."""

import datetime as dt
import os
import re

import pytest
from biblioflow.operators.authors import author_authority
from tests.reference import decode


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _waits(requests, ledger, start):
    expected = []
    for request_id, isbn, at in requests:
        own = ledger.get(isbn, [])
        known = [(seq, level) for logged, seq, level in own if logged <= at]
        level = max(known)[1] if known else start.get(isbn) or 0
        if level <= 0:
            expected.append((request_id, isbn, at, min((logged for logged, _, level in own if logged > at and level > 0), default=None)))
    return sorted(expected, key=repr)


def test_spellings_of_one_author(spark):
    names = ["Émile Zola"] * 2 + ["EMILE ZOLA", "emile  zola", "Emile-Zola", "Zola", "Zoé", "ZOE", "!!", "??", None, "Émile Zola."]
    frame = spark.createDataFrame([(n, i if i % 4 else None) for i, n in enumerate(names)], "auteur string, nb_exemplaires int")
    found = {r.auteur: (r.n_rows, r.auteur_retenu, r.total_author) for r in author_authority(frame).collect()}
    zola = sum(i for i in (0, 1, 2, 3, 4, 11) if i % 4)
    for name in ("Émile Zola", "EMILE ZOLA", "emile  zola", "Emile-Zola", "Émile Zola."):
        assert found.pop(name)[1:] == ("Émile Zola", zola)
    assert found == {"Zola": (1, "Zola", 5), "Zoé": (1, "Zoé", 13), "ZOE": (1, "Zoé", 13), "!!": (1, "!!", None), "??": (1, "??", 9)}
