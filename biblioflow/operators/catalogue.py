"""Catalogue cleaning, consolidation into books, and the merged book view.

The landed catalogue holds one row per book and branch, every cell still
text.  ``clean_catalogue`` types it once; ``consolidate_catalogue`` makes
one entry per ISBN in first-seen order; ``books_with_stock`` joins that to
the saved stock snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.functions import strict_date, strict_int, strip_to_null, strip_ws
from biblioflow.operators.joins import lookup_join

# Placeholders the reader interface shows for a missing title and author.
UNKNOWN_TITLE = "Titre inconnu"
UNKNOWN_AUTHOR = "Inconnu"

BOOK_COLUMNS = ["isbn", "titre", "auteur", "categorie", "date_publication", "stock_initial", "stock_actuel", "first_row_order"]


def clean_catalogue(raw: DataFrame) -> DataFrame:
    """Typed catalogue rows, one per raw row (repeated lines included).

    ISBN, title, author, category and date lose surrounding white space and
    become NULL when nothing is left.  The date is a DATE only when it is
    exactly ``yyyy-MM-dd`` and a real day; the copy count an INT only when
    it is an optional sign then digits.  The branch is copied unchanged.
    """
    date_text = strip_to_null(F.col("date_publication"))
    return raw.select(
        F.col("row_order").cast("bigint").alias("row_order"),
        strip_to_null(F.col("isbn")).alias("isbn"),
        strip_to_null(F.col("titre")).alias("titre"),
        strip_to_null(F.col("auteur")).alias("auteur"),
        strip_to_null(F.col("categorie")).alias("categorie"),
        strict_date(date_text).alias("date_publication"),
        strict_int(strip_ws(F.col("nb_exemplaires"))).alias("nb_exemplaires"),
        F.col("bibliotheque"),
    )


def consolidate_catalogue(catalogue: DataFrame) -> DataFrame:
    """One entry per ISBN (NULL ISBNs form one entry).

    Title, author, category and date come from the ISBN's row with the
    smallest ``row_order`` even when they are NULL; ``stock_initial`` sums
    the copies over all rows and branches.  ``min_by`` and ``sum`` both
    aggregate partially before the shuffle, so a very popular ISBN costs
    one row per map task, not one row per holding.
    """
    first = F.struct("titre", "auteur", "categorie", "date_publication")
    return (
        catalogue.groupBy("isbn")
        .agg(
            F.min_by(first, F.col("row_order")).alias("first"),
            F.sum(F.col("nb_exemplaires").cast("bigint")).alias("stock_initial"),
            F.min("row_order").alias("first_row_order"),
        )
        .select(
            "isbn",
            "first.titre",
            "first.auteur",
            "first.categorie",
            "first.date_publication",
            "stock_initial",
            "first_row_order",
        )
    )


def books_with_stock(books: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The merged book view: every consolidated book with its current stock.

    ``snapshot`` holds one entry per ISBN (``isbn, stock_initial,
    stock_actuel``).  Stock is 0 when the ISBN has no entry, the entry's
    value is NULL, or the book's ISBN is NULL; negative values are kept.
    ``stock_initial`` stays the catalogue sum.  Snapshot-only ISBNs are
    dropped.
    """
    stock = snapshot.select("isbn", F.col("stock_actuel").alias("_snapshot_actuel"))
    return books.join(stock, "isbn", "left").select(
        "isbn",
        "titre",
        "auteur",
        "categorie",
        "date_publication",
        "stock_initial",
        F.coalesce(F.col("_snapshot_actuel"), F.lit(0).cast("bigint")).alias("stock_actuel"),
        "first_row_order",
    )


def book_availability(books: DataFrame) -> DataFrame:
    """Availability as shown to readers, with placeholder title and author."""
    return books.select(
        "isbn",
        F.coalesce(F.nullif(F.col("titre"), F.lit("")), F.lit(UNKNOWN_TITLE)).alias("titre"),
        F.coalesce(F.nullif(F.col("auteur"), F.lit("")), F.lit(UNKNOWN_AUTHOR)).alias("auteur"),
        "stock_actuel",
        (F.col("stock_actuel") > 0).alias("disponible"),
    )


def lookup_stock(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Saved stock entry for each request whose ISBN equals a snapshot key exactly.

    A bestseller named by a large share of requests is joined without a
    shuffle (see :func:`biblioflow.operators.joins.lookup_join`).
    """
    keys = requests.select("request_id", "isbn").where(F.col("isbn").isNotNull())
    entries = snapshot.select("isbn", "stock_initial", "stock_actuel")
    return lookup_join(keys, entries, "isbn").select("request_id", "isbn", "stock_initial", "stock_actuel")


def lookup_books(requests: DataFrame, books: DataFrame) -> DataFrame:
    """Merged book entry for each request whose ISBN equals a book's ISBN exactly."""
    keys = requests.select("request_id", "isbn").where(F.col("isbn").isNotNull())
    return lookup_join(keys, books, "isbn").select("request_id", *BOOK_COLUMNS)
