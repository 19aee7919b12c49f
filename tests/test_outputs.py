"""Files the jobs must leave behind: one-file CSV reports, JSON snapshot documents, stored tables."""

import csv
import json
import os

import pytest

from biblioflow.config import job_dir
from biblioflow.plans import catalogue_jobs


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _files(folder, suffix):
    base = _local(folder)
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(base) for f in fs if f.endswith(suffix) and not f.startswith("."))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_reports_are_single_csv_files_in_order(spark, tables):
    catalogue_jobs.top_authors(spark, tables)
    catalogue_jobs.books_per_year(spark, tables)
    expected_top = [(r.auteur, r.total_exemplaires) for r in catalogue_jobs.top_authors(spark, tables).collect()]
    (top_file,) = _files(job_dir(spark, tables, "top_authors") + "/report", ".csv")
    with open(top_file, encoding="utf-8", newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == ["auteur", "total_exemplaires"]
    assert [(a or None, int(t) if t else None) for a, t in lines[1:]] == expected_top
    totals = [int(t) if t else -1 for _, t in lines[1:]]
    assert totals == sorted(totals, reverse=True)
    (year_file,) = _files(job_dir(spark, tables, "books_per_year") + "/report", ".csv")
    with open(year_file, encoding="utf-8", newline="") as fh:
        years = [row[0] for row in list(csv.reader(fh))[1:]]
    assert years[0] == ""  # the NULL year comes first
    assert [int(y) for y in years[1:]] == sorted(int(y) for y in years[1:])


def test_nightly_job_writes_every_output(spark, tables):
    opening = {r.isbn: (r.stock_initial, r.stock_actuel) for r in catalogue_jobs.catalogue_batch_analytics(spark, tables).collect()}
    root = job_dir(spark, tables, "catalogue_batch_analytics")
    documents = {}
    for path in _files(root + "/stock_snapshot", ".txt"):
        with open(path, encoding="utf-8") as fh:
            body = json.load(fh)
        assert not set(body) & set(documents)  # each ISBN in exactly one document
        documents.update(body)
    assert documents == {k: {"stock_initial": v[0], "stock_actuel": v[1]} for k, v in opening.items() if k is not None}
    assert _files(root + "/" + catalogue_jobs.CATEGORY_REPORT, ".parquet")
    assert len(_files(root + "/" + catalogue_jobs.TOP_AUTHORS_REPORT, ".csv")) == 1
    assert len(_files(root + "/" + catalogue_jobs.YEAR_REPORT, ".csv")) == 1
    stored = spark.read.parquet(root + "/catalogue")
    assert stored.count() == spark.read.parquet(os.path.join(tables, "holdings.parquet")).count()
