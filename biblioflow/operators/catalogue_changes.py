"""What a newly landed catalogue changes, kept as a history over landings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Compared columns, in the order in which differing ones are listed.
COMPARED = ("titre", "auteur", "categorie", "date_publication", "stock_initial")


def changed_books(previous: DataFrame, new: DataFrame) -> DataFrame:
    """Books that only one of two consolidated catalogues has, or that differ between them.

    ``isbn``, ``change`` (added, removed or changed), the differing
    ``fields``, ``stock_before`` and ``stock_after``.  Missing values equal
    each other; books without an ISBN are left out.
    """
    side = lambda books, name: books.where("isbn is not null").select("isbn", F.struct(*COMPARED).alias(name))
    both = side(previous, "old").join(side(new, "new"), "isbn", "full")
    differing = [F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), F.lit(name)) for name in COMPARED]
    present = F.col("old").isNotNull() & F.col("new").isNotNull()
    fields = F.when(present, F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = both.select(
        "isbn", change.alias("change"), fields.alias("fields"), F.col("old.stock_initial").alias("stock_before"), F.col("new.stock_initial").alias("stock_after")
    )
    return found.where((F.col("change") != "changed") | (F.size("fields") > 0))


def record_changes(changes: DataFrame, history: str, landing: str) -> DataFrame:
    """Add the changes of one ``landing`` to the history and return them from there.

    Each landing has its own part of the history: recording it again
    replaces that part with the same rows and leaves the others alone.
    """
    path = f"{history}/landing={landing}"
    changes.write.mode("overwrite").parquet(path)
    return changes.sparkSession.read.schema(changes.schema).parquet(path)
