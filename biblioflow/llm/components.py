"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biblioflow.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of ``edges`` (``a``, ``b``).

    Each round gives a node the smallest label around it and then that
    label's own label, so long chains shrink by halves.  Every round is
    written to the shared folder; only a count of changes returns here.
    """
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = stored(both.union(both.select("other", "node")).where("node <> other").distinct(), "edges")
    labels = stored(both.groupBy("node").agg(F.min("other").alias("near")).select(
        "node", F.least("node", "near").alias("component"), F.lit(True).alias("changed")), "components")
    while labels.where("changed").limit(1).count():
        around = both.join(labels.select(F.col("node").alias("other"), "component"), "other")
        near = around.groupBy("node").agg(F.min("component").alias("near"))
        closer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        onward = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        jumped = closer.join(onward, "label", "left").select(
            "node", F.least("label", F.coalesce("next", "label")).alias("component"), "old")
        labels = stored(jumped.select("node", "component", (F.col("component") < F.col("old")).alias("changed")), "components")
    return labels.select("node", "component")
