"""Jobs over the stored tables compared with their reference SQL run by DuckDB."""

import os

import duckdb
import pytest

from biblioflow.plans import catalogue_jobs, text_jobs
from biblioflow.plans.oracle import statement
from tests.conftest import rows

JOBS = {
    "clean_catalogue": catalogue_jobs.clean_catalogue,
    "duplicate_isbn_rows": catalogue_jobs.duplicate_isbn_rows,
    "invalid_catalogue_cells": catalogue_jobs.invalid_catalogue_cells,
    "consolidate_catalogue": catalogue_jobs.consolidate_catalogue,
    "category_stats": catalogue_jobs.category_stats,
    "author_totals": catalogue_jobs.author_totals,
    "top_authors": catalogue_jobs.top_authors,
    "books_per_year": catalogue_jobs.books_per_year,
    "catalogue_landing": catalogue_jobs.catalogue_landing,
    "catalogue_verification": catalogue_jobs.catalogue_verification,
    "catalogue_batch_analytics": catalogue_jobs.catalogue_batch_analytics,
    "top_authors_api": catalogue_jobs.top_authors_api,
    "tokenize_lines": text_jobs.tokenize_lines,
    "word_count_job": text_jobs.word_count_job,
}
TABLES = ["holdings", "text_lines", "lending_events", "stock_shards", "loan_requests", "event_posts"]


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, data_dir, name):
    got = rows(JOBS[name](spark, data_dir))
    expected = sorted((tuple(r) for r in duck(data_dir).execute(statement(name)).fetchall()), key=repr)
    assert got == expected


def test_category_stats_estimate_is_within_bounds(spark, data_dir):
    exact = {r.categorie: r for r in catalogue_jobs.category_stats(spark, data_dir).collect()}
    approx = catalogue_jobs.category_stats_approx(spark, data_dir).collect()
    assert len(approx) == len(exact) == len({r.categorie for r in approx})
    for r in approx:
        e = exact[r.categorie]
        assert r.total_exemplaires == e.total_exemplaires
        assert abs(r.nb_titres_distincts - e.nb_titres_distincts) <= max(0.05 * e.nb_titres_distincts, 2)


def test_word_counts_are_written_sorted(spark, data_dir):
    from biblioflow.config import job_dir

    text_jobs.word_count_job(spark, data_dir)
    out = job_dir(spark, data_dir, "word_count_job") + "/counts"
    lines = [r.value for r in spark.read.text(out).collect()]
    files = sorted(f for f in os.listdir(out[len("file:"):] if out.startswith("file:") else out) if f.startswith("part-"))
    assert files
    words = [line.split("\t")[0] for line in lines]
    encoded = [w.encode("utf-8") for w in words]
    assert len(set(words)) == len(words)
    # Files follow each other in word order, each sorted within.
    collected = []
    base = out[len("file:"):] if out.startswith("file:") else out
    for f in files:
        with open(os.path.join(base, f), encoding="utf-8") as fh:
            collected += [line.rstrip("\n").split("\t")[0] for line in fh]
    assert [w.encode("utf-8") for w in collected] == sorted(encoded)
