"""Checks of the landed catalogue: repeated ISBNs, bad dates, bad copy counts.

The cells are judged as landed, before cleaning, so the checks report
exactly what a later cleaning step will turn into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.functions import strict_date, strict_int, strip_ws
from biblioflow.operators.joins import lookup_join

CHECKS = ("duplicate_isbns", "dates", "copy_counts")


def _missing_is_one_value(isbn):
    """NULL and the empty string are one shared missing ISBN."""
    return F.when(isbn.isNull() | (isbn == ""), F.lit(None).cast("string")).otherwise(isbn)


def isbn_counts(raw: DataFrame) -> DataFrame:
    """Rows per stored ISBN value (missing values pooled), aggregated map-side first."""
    return raw.groupBy(_missing_is_one_value(F.col("isbn")).alias("isbn_key")).agg(F.count("*").alias("n_rows"))


def duplicate_isbn_rows(raw: DataFrame) -> DataFrame:
    """Every row whose stored ISBN occurs in two rows or more, first occurrence included.

    Counts are aggregated first and joined back, instead of a window over
    the ISBN: a window would put all rows of a very popular ISBN, or all
    rows without one, in one task, while the join splits such keys off.
    """
    # Missing ISBNs are a key like any other here, told apart by the sign in front.
    key = lambda isbn: F.coalesce(F.concat(F.lit("="), isbn), F.lit("")).alias("_key")
    counts = isbn_counts(raw).where(F.col("n_rows") > 1).select(key(F.col("isbn_key")), "n_rows")
    rows = raw.select("row_order", "isbn", key(_missing_is_one_value(F.col("isbn"))))
    return lookup_join(rows, counts, "_key").select("row_order", "isbn", "n_rows")


def cell_flags(raw: DataFrame) -> DataFrame:
    """``bad_date`` and ``bad_count`` for every raw row.

    A date is bad when present (not NULL, not blank) but not exactly
    ``yyyy-MM-dd`` naming a real day once stripped.  A count is bad unless,
    once stripped, it is an optional sign then digits within INT range;
    missing counts and ``3.0`` are bad, ``-1`` is fine.
    """
    date_text = strip_ws(F.col("date_publication"))
    present = date_text.isNotNull() & (date_text != "")
    bad_date = present & strict_date(date_text).isNull()
    bad_count = F.coalesce(strict_int(strip_ws(F.col("nb_exemplaires"))).isNull(), F.lit(True))
    return raw.select(
        "row_order",
        "date_publication",
        "nb_exemplaires",
        F.coalesce(bad_date, F.lit(False)).alias("bad_date"),
        bad_count.alias("bad_count"),
    )


def invalid_catalogue_cells(raw: DataFrame) -> DataFrame:
    """Rows whose date or copy count fails the checks.

    Rows are emitted through a generator rather than a filter, which
    Catalyst would push below the projection and evaluate the checks twice.
    """
    flags = cell_flags(raw)
    row = F.struct(*flags.columns)
    return flags.select(F.inline(F.when(F.col("bad_date") | F.col("bad_count"), F.array(row))))


def catalogue_verification(raw: DataFrame) -> DataFrame:
    """One verdict row per check: ``check, n_rows, n_invalid, ok``.

    Two aggregations over the landed rows, each partial before its
    shuffle; a failing check never stops the others.
    """
    flags = cell_flags(raw).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("bad_date")).alias("bad_dates"),
        F.count_if(F.col("bad_count")).alias("bad_counts"),
    )
    cell_checks = flags.select(
        "n_rows",
        F.inline(
            F.array(
                F.struct(F.lit("dates").alias("check"), F.col("bad_dates").alias("n_invalid")),
                F.struct(F.lit("copy_counts").alias("check"), F.col("bad_counts").alias("n_invalid")),
            )
        ),
    )
    # The per-ISBN counts also sum to the number of rows.
    duplicate_check = isbn_counts(raw).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.lit("duplicate_isbns").alias("check"),
        F.coalesce(F.sum(F.when(F.col("n_rows") > 1, F.col("n_rows"))), F.lit(0)).alias("n_invalid"),
    )
    return duplicate_check.unionByName(cell_checks).select(
        "check",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_invalid").cast("bigint").alias("n_invalid"),
        (F.col("n_invalid") == 0).alias("ok"),
    )
