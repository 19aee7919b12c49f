"""Catalogue reports: category statistics, author totals, top authors,
books per year and the opening stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.operators.stock import stock_level


def category_stats(catalogue: DataFrame) -> DataFrame:
    """Per category: distinct non-NULL ISBNs and total copies.

    NULL is a category of its own and case matters.  A repeated line adds
    to the copies but not to the distinct count.
    """
    return catalogue.groupBy("categorie").agg(
        F.count_distinct("isbn").alias("nb_titres_distincts"),
        F.sum(F.col("nb_exemplaires").cast("bigint")).alias("total_exemplaires"),
    )


def category_stats_approx(catalogue: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Category statistics with the distinct ISBN count estimated.

    HyperLogLog++ keeps a fixed-size sketch per category, so the distinct
    count needs no second shuffle by (category, ISBN).  With the default
    ``relative_sd`` of 1 % the estimate stays within max(5 %, 2) of the
    exact count; sketches are exact for small groups.  Copies stay exact.
    """
    return catalogue.groupBy("categorie").agg(
        F.approx_count_distinct("isbn", relative_sd).cast("bigint").alias("nb_titres_distincts"),
        F.sum(F.col("nb_exemplaires").cast("bigint")).alias("total_exemplaires"),
    )


def author_totals(catalogue: DataFrame) -> DataFrame:
    """Total copies per author over all branches (NULL author is a group)."""
    return catalogue.groupBy("auteur").agg(
        F.sum(F.col("nb_exemplaires").cast("bigint")).alias("total_exemplaires")
    )


def top_authors(totals: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` authors with the most copies.

    NULL totals rank last; ties go to the author first in code-point
    order, NULL author first.  Spark plans this as a per-partition top-k
    followed by a merge of ``k`` rows per partition.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return totals.orderBy(
        F.col("total_exemplaires").desc_nulls_last(), F.col("auteur").asc_nulls_first()
    ).limit(k)


def books_per_year(catalogue: DataFrame) -> DataFrame:
    """Distinct non-NULL ISBNs per publication year; NULL dates form the NULL year."""
    return (
        catalogue.groupBy(F.year("date_publication").cast("int").alias("annee"))
        .agg(F.count_distinct("isbn").alias("nb_livres_distincts"))
    )


def initial_stock(catalogue: DataFrame) -> DataFrame:
    """Opening stock: copies per ISBN over all branches; ``stock_actuel`` starts equal."""
    return (
        catalogue.groupBy("isbn")
        .agg(F.sum(F.col("nb_exemplaires").cast("bigint")).alias("stock_initial"))
        .withColumn("stock_actuel", F.col("stock_initial"))
    )


def most_borrowed(events: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ISBNs with the most copies lent (``pret`` quantities summed).

    Ties go to the ISBN first in code-point order.  Loans are counted per
    ISBN with partial aggregation, so a bestseller adds one row per map
    task; the title and author come from the book view (NULL for an ISBN
    outside the catalogue).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    lent = (
        events.where(F.col("action") == "pret")
        .groupBy("isbn")
        .agg(F.count("*").alias("n_loans"), F.sum(F.col("quantite").cast("decimal(20,0)")).alias("copies_lent"))
    )
    top = lent.orderBy(F.col("copies_lent").desc(), F.col("isbn").asc()).limit(k)
    # `top` holds at most k rows, so the lookup of their titles is a k-row join.
    named = top.join(books.select("isbn", "titre", "auteur"), "isbn", "left")
    return named.select("isbn", "titre", "auteur", "n_loans", stock_level(F.col("copies_lent")).alias("copies_lent"))


def request_outcomes_per_day(decisions: DataFrame) -> DataFrame:
    """Borrow and return decisions counted per day (UTC), kind and status."""
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("requested_at").cast("timestamp_ntz")))
    return decisions.groupBy(day.alias("jour"), "kind", "status").agg(F.count("*").alias("n_requests"))
