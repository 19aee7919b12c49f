"""The stock fold: edge cases, a sequential brute force, and splitting properties."""

import random

import pytest
from tests.conftest import plan_text
from tests.reference import fold

EVENT_SCHEMA = "isbn string, seq bigint, action string, quantite bigint"
SNAP_SCHEMA = "isbn string, stock_initial bigint, stock_actuel bigint"


def _random_log(seed, n_isbns=6, n_events=400):
    """Made-up log and snapshot: random loans, returns and unknown actions, one very popular ISBN."""
    rnd = random.Random(seed)
    isbns = [f"I{i}" for i in range(n_isbns)]
    weights = [30] + [1] * (n_isbns - 1)  # one very popular ISBN
    seqs = rnd.sample(range(10 * n_events), n_events)
    actions = ["pret", "retour", "perdu", "PRET"]
    events = [(rnd.choices(isbns, weights)[0], s, rnd.choice(actions), rnd.randint(1, 4)) for s in seqs]
    snapshot = [(i, rnd.randint(0, 9), rnd.choice([None, -2, 0, 3, 7])) for i in isbns[: n_isbns - 1]]
    return snapshot, events


def test_plans_have_no_python_and_partitioned_windows(spark, sf001):
    from biblioflow.plans import stock_jobs

    text = plan_text(stock_jobs.stock_ledger(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "InPandas"):
        assert python_node not in text
    assert "SinglePartition" not in text
