"""Loans and returns over time: overdue loans, circulation per category, turnover, and stock per branch.

An event's time is its intake time, or when the broker stored it if that is
missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblioflow.functions import strip_to_null
from biblioflow.operators.joins import lookup_join
from biblioflow.operators.stock import closing_stock

LOAN, RETURN = "pret", "retour"
#: Days until a loan is due.
LOAN_DAYS = 28
#: Seconds of one reader's loans of one book that are ordered in one task.
SLICE_SECONDS = 24 * 3600


def event_time() -> Column:
    return F.coalesce("timestamp", "logged_at")


def overdue_loans(events: DataFrame, now: Column, days: int = LOAN_DAYS, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Loans not followed by a return of the same ISBN and login in time, seen from ``now``.

    ``events`` holds ``seq, isbn, login, action, at``; those without a login
    are left out.  ``returned_at`` is the time of the next return, late or
    missing.  The next return is looked for within a slice of time first,
    then in the first return of the slices after it, so a reader with very
    many loans of one book is spread over tasks.
    """
    pair = ["isbn", "login"]
    slice_ = F.floor(F.unix_micros("at") / F.lit(slice_seconds * 1_000_000)).alias("slice")
    moves = events.where(F.col("login").isNotNull() & F.col("action").isin(LOAN, RETURN)).select("seq", *pair, "action", "at", slice_)
    returned = F.when(F.col("action") == RETURN, F.col("at"))
    # Backwards in time, the last return seen is the next one.
    back = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    within = back(Window.partitionBy(*pair, "slice").orderBy(F.desc("at"), F.desc("seq")))
    after = back(Window.partitionBy(*pair).orderBy(F.desc("slice")))
    slices = moves.groupBy(*pair, "slice").agg(F.min(returned).alias("first"))
    later = slices.select(*pair, "slice", F.last("first", ignorenulls=True).over(after).alias("later"))
    loans = moves.withColumn("next", F.last(returned, ignorenulls=True).over(within)).where(F.col("action") == LOAN)
    due = F.col("at") + F.expr(f"INTERVAL '{days}' DAY")
    return (
        loans.join(later, [*pair, "slice"])
        .select("seq", *pair, F.col("at").alias("borrowed_at"), due.alias("due_at"), F.coalesce("next", "later").alias("returned_at"))
        .where((F.col("due_at") < now) & (F.col("returned_at").isNull() | (F.col("returned_at") > F.col("due_at"))))
    )


def monthly_circulation(events: DataFrame, books: DataFrame) -> DataFrame:
    """Copies lent and returned, readers and titles lent per month (UTC) and category.

    Events of ISBNs outside ``books`` count under a NULL category.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("at") / F.lit(86_400_000_000)).cast("int"))
    moves = events.where(F.col("action").isin(LOAN, RETURN)).select(
        F.trunc(day, "month").cast("date").alias("month"), "isbn", "login", "action", F.col("quantite").cast("decimal(38,0)").alias("quantite")
    )
    known = lookup_join(moves, books.where("isbn is not null").select("isbn", "categorie"), "isbn", "left")
    copies = lambda action: F.sum(F.when(F.col("action") == action, F.col("quantite")).otherwise(0)).cast("decimal(38,0)")
    return known.groupBy("month", "categorie").agg(
        copies(LOAN).alias("copies_lent"),
        copies(RETURN).alias("copies_returned"),
        F.countDistinct("login").alias("n_readers"),
        F.countDistinct(F.when(F.col("action") == LOAN, F.col("isbn"))).alias("n_titles"),
    )


def collection_turnover(events: DataFrame, books: DataFrame) -> DataFrame:
    """Copies lent, last loan and loans per copy held of every book, never-borrowed ones included."""
    lent = events.where(F.col("action") == LOAN).groupBy("isbn").agg(
        F.sum(F.col("quantite").cast("decimal(38,0)")).cast("decimal(38,0)").alias("lent"), F.max("at").alias("last_loan_at")
    )
    copies = F.coalesce(F.col("lent"), F.lit(0).cast("decimal(38,0)"))
    return books.where("isbn is not null").join(lent, "isbn", "left").select(
        "isbn",
        "titre",
        "categorie",
        "stock_initial",
        copies.alias("copies_lent"),
        "last_loan_at",
        F.when(F.col("stock_initial") >= 1, copies.cast("double") / F.col("stock_initial")).alias("turnover"),
    )


def stock_by_branch(catalogue: DataFrame, events: DataFrame) -> DataFrame:
    """Copies held and current stock per branch and ISBN.

    ``catalogue`` holds cleaned rows, ``events`` usable ones with their
    ``branche``.  Branches are compared without surrounding white space;
    blank and missing ones are one branch, NULL.  Each branch's stock is
    folded on its own, so a loan can only take what that branch holds.
    """
    place = lambda branch: F.struct(strip_to_null(F.col(branch)).alias("bibliotheque"), "isbn").alias("isbn")
    held = catalogue.where("isbn is not null").select(place("bibliotheque"), "nb_exemplaires").groupBy("isbn").agg(
        F.coalesce(F.sum("nb_exemplaires"), F.lit(0)).cast("bigint").alias("stock_initial")
    )
    moved = events.select(place("branche"), "seq", "action", "quantite")
    closing = closing_stock(moved, held.withColumn("stock_actuel", F.col("stock_initial")))
    return closing.select("isbn.*", F.col("stock_initial").alias("nb_exemplaires"), "stock_actuel")


def refreshed_stock(books: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The saved stock after a new catalogue: new copy counts, less the copies that are out.

    Copies out are the snapshot's ``stock_initial - stock_actuel``, 0 if
    either is missing.  Books without a count, and ISBNs that left the
    catalogue, keep their saved values.
    """
    saved = snapshot.select("isbn", F.struct("stock_initial", "stock_actuel").alias("saved"))
    both = books.where("isbn is not null").select("isbn", "stock_initial", F.lit(True).alias("listed")).join(saved, "isbn", "full")
    held, out = F.col("stock_initial"), F.coalesce(F.col("saved.stock_initial") - F.col("saved.stock_actuel"), F.lit(0))
    keeps = F.col("saved").isNotNull() & held.isNull()
    return both.select(
        "isbn",
        F.when(keeps, F.col("saved.stock_initial")).otherwise(held).alias("stock_initial"),
        F.when(keeps, F.col("saved.stock_actuel")).otherwise(held - out).alias("stock_actuel"),
    )
