"""Catalogue jobs: landing, checks, cleaning and the nightly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.config import job_dir
from biblioflow.operators import analytics, quality
from biblioflow.operators.catalogue import clean_catalogue as clean_rows
from biblioflow.operators.catalogue import consolidate_catalogue as consolidate_rows
from biblioflow.plans import inputs
from biblioflow.sources.landing import land_catalogue
from biblioflow.sources.reports import read_csv_report, write_parquet_report, write_single_csv
from biblioflow.sources.stock_json import shards_for, write_snapshot

# Folder names of the nightly outputs, as the readers of these reports expect them.
CATEGORY_REPORT = "statistiques_par_categorie"
TOP_AUTHORS_REPORT = "top_3_auteurs"
YEAR_REPORT = "repartition_par_annee"

TOP_AUTHORS_SCHEMA = "auteur STRING, total_exemplaires BIGINT"
BOOKS_PER_YEAR_SCHEMA = "annee INT, nb_livres_distincts BIGINT"


def catalogue_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalogue lines as a table (replacing the previous copy) and list what landed per file."""
    out = job_dir(spark, data_dir, "catalogue_landing") + "/landed"
    return land_catalogue(inputs.holdings(spark, data_dir), out)


def catalogue_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the three landed-catalogue checks."""
    return quality.catalogue_verification(inputs.holdings(spark, data_dir))


def duplicate_isbn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row whose stored ISBN repeats."""
    return quality.duplicate_isbn_rows(inputs.holdings(spark, data_dir))


def invalid_catalogue_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a bad date or count, written to a quarantine table."""
    out = job_dir(spark, data_dir, "invalid_catalogue_cells") + "/quarantine"
    quality.invalid_catalogue_cells(inputs.holdings(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed catalogue once and store it for later jobs."""
    out = job_dir(spark, data_dir, "clean_catalogue") + "/catalogue"
    clean_rows(inputs.holdings(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def consolidate_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per ISBN in first-seen order, copies summed."""
    return consolidate_rows(inputs.catalogue(spark, data_dir))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ISBNs and copies per category, written as a Parquet report."""
    out = job_dir(spark, data_dir, "category_stats") + "/report"
    write_parquet_report(analytics.category_stats(inputs.catalogue(spark, data_dir)), out)
    return spark.read.parquet(out)


def category_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category statistics with an estimated distinct ISBN count."""
    return analytics.category_stats_approx(inputs.catalogue(spark, data_dir))


def author_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies per author."""
    return analytics.author_totals(inputs.catalogue(spark, data_dir))


def _write_top_authors(catalogue: DataFrame, path: str, k: int) -> None:
    top = analytics.top_authors(analytics.author_totals(catalogue), k)
    write_single_csv(top, path, [F.col("total_exemplaires").desc_nulls_last(), F.col("auteur").asc_nulls_first()])


def _write_books_per_year(catalogue: DataFrame, path: str) -> None:
    write_single_csv(analytics.books_per_year(catalogue), path, [F.col("annee").asc_nulls_first()])


def top_authors(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k authors with the most copies, written as one CSV file in rank order."""
    out = job_dir(spark, data_dir, "top_authors") + "/report"
    _write_top_authors(inputs.catalogue(spark, data_dir), out, k)
    return read_csv_report(spark, out, TOP_AUTHORS_SCHEMA)


def books_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ISBNs per publication year, written as one CSV file, NULL year first."""
    out = job_dir(spark, data_dir, "books_per_year") + "/report"
    _write_books_per_year(inputs.catalogue(spark, data_dir), out)
    return read_csv_report(spark, out, BOOKS_PER_YEAR_SCHEMA)


def read_top_authors(spark: SparkSession, path: str) -> DataFrame:
    """The saved top-authors report with its total renamed to ``nb_exemplaires``."""
    return read_csv_report(spark, path, TOP_AUTHORS_SCHEMA).withColumnRenamed("total_exemplaires", "nb_exemplaires")


def top_authors_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the saved top-authors ranking, as the reader interface asks for it."""
    out = job_dir(spark, data_dir, "top_authors_api") + "/" + TOP_AUTHORS_REPORT
    _write_top_authors(inputs.catalogue(spark, data_dir), out, 3)
    return read_top_authors(spark, out)


def catalogue_batch_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly batch job.

    Cleans the catalogue once and stores it; from the stored copy writes
    the category report (Parquet), the top-3 authors and books-per-year
    reports (one CSV file each) and the opening stock as ISBN-keyed JSON
    snapshot documents.  Returns the opening stock.  Rerunning replaces
    every output.
    """
    root = job_dir(spark, data_dir, "catalogue_batch_analytics")
    stored = f"{root}/catalogue"
    clean_rows(inputs.holdings(spark, data_dir)).write.mode("overwrite").parquet(stored)
    catalogue = spark.read.parquet(stored)
    write_parquet_report(analytics.category_stats(catalogue), f"{root}/{CATEGORY_REPORT}")
    _write_top_authors(catalogue, f"{root}/{TOP_AUTHORS_REPORT}", 3)
    _write_books_per_year(catalogue, f"{root}/{YEAR_REPORT}")
    opening = f"{root}/stock_initial"
    analytics.initial_stock(catalogue).write.mode("overwrite").parquet(opening)
    stock = spark.read.parquet(opening)
    write_snapshot(stock, f"{root}/stock_snapshot", shards_for(stock.count()))
    return stock
