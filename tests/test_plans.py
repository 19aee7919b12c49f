"""Physical plans of the batch jobs: no Python evaluation, pruned scans, stable results."""

import pytest
from pyspark.sql import functions as F

from biblioflow.operators.catalogue import clean_catalogue, consolidate_catalogue
from biblioflow.plans import book_jobs, catalogue_jobs, stock_jobs, text_jobs
from biblioflow.sources.tables import read_table
from tests.conftest import plan_text, rows

BATCH_JOBS = [
    catalogue_jobs.consolidate_catalogue,
    catalogue_jobs.duplicate_isbn_rows,
    catalogue_jobs.catalogue_verification,
    catalogue_jobs.author_totals,
    catalogue_jobs.category_stats_approx,
    book_jobs.books_with_stock,
    book_jobs.book_lookup,
    book_jobs.stock_lookup,
    book_jobs.book_availability,
    stock_jobs.decode_lending_events,
    stock_jobs.rejected_events,
    stock_jobs.stock_catalogue_reconciliation,
    text_jobs.tokenize_lines,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_plans_stay_in_the_jvm(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "InPandas", "PythonUDF"):
        assert python_node not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(catalogue_jobs.author_totals(spark, sf001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("titre" not in s and "bibliotheque" not in s for s in schemas)


def test_first_row_wins_whatever_the_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "holdings")
    a = consolidate_catalogue(clean_catalogue(raw.repartition(1)))
    b = consolidate_catalogue(clean_catalogue(raw.repartition(7, F.rand(3))))
    assert rows(a) == rows(b)


def test_command_line_runner_stores_a_job_result(spark, sf001, scratch):
    import os

    from biblioflow.__main__ import JOBS, main

    assert "stock_batch_replay" in JOBS and "store_seed" not in JOBS
    out = os.path.join(scratch, "closing")
    main(["author_totals", sf001, "--output", out])
    assert rows(spark.read.parquet(out)) == rows(catalogue_jobs.author_totals(spark, sf001))
