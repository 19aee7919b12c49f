"""ISBN reconciliation between the catalogue, the saved stock and the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_isbns(catalogue: DataFrame, snapshot_rows: DataFrame, events: DataFrame) -> DataFrame:
    """One row per distinct non-NULL ISBN string found in any input.

    Each input is counted per ISBN on its own (partial aggregation), the
    three small results are stacked and summed per ISBN: one shuffle of
    pre-aggregated rows and no join.
    """
    zero = F.lit(0).cast("bigint")
    cat = catalogue.where(F.col("isbn").isNotNull()).groupBy("isbn").agg(
        F.count("*").alias("n_cat"))
    cat = cat.select("isbn", "n_cat", zero.alias("n_snap"), zero.alias("n_ev"))
    snap = snapshot_rows.where(F.col("isbn").isNotNull()).groupBy("isbn").agg(F.count("*").alias("n_snap"))
    snap = snap.select("isbn", zero.alias("n_cat"), "n_snap", zero.alias("n_ev"))
    ev = events.where(F.col("isbn").isNotNull()).groupBy("isbn").agg(F.count("*").alias("n_ev"))
    ev = ev.select("isbn", zero.alias("n_cat"), zero.alias("n_snap"), "n_ev")
    stacked = cat.unionByName(snap).unionByName(ev)
    totals = stacked.groupBy("isbn").agg(
        F.sum("n_cat").alias("n_catalogue_rows"), F.sum("n_snap").alias("n_snap"), F.sum("n_ev").alias("n_events")
    )
    return totals.select(
        "isbn",
        (F.col("n_catalogue_rows") > 0).alias("in_catalogue"),
        F.col("n_catalogue_rows").cast("bigint").alias("n_catalogue_rows"),
        (F.col("n_snap") > 0).alias("in_snapshot"),
        F.col("n_events").cast("bigint").alias("n_events"),
    )
