"""One preferred spelling for each author."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def author_key(name: str) -> str:
    """What the spellings of one author have in common: letters and digits, without accents or case.

    A spelling without any letter or digit stands for itself.
    """
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M")).casefold()
    words = "".join(c if unicodedata.category(c)[0] == "L" or c.isdecimal() else " " for c in plain).split()
    return " ".join(words) or f" {name}"


@F.pandas_udf(StringType())
def author_keys(names: pd.Series) -> pd.Series:
    return names.map(author_key)


def author_authority(catalogue: DataFrame) -> DataFrame:
    """Every spelling with its rows, the author's preferred spelling and the copies under all spellings.

    The spelling with the most rows is preferred, of equals the greatest in
    code-point order, which favours lower case and accents.
    """
    spellings = catalogue.where("auteur is not null").groupBy("auteur").agg(
        F.count("*").alias("n_rows"), F.sum(F.col("nb_exemplaires").cast("bigint")).alias("copies")
    )
    keyed = spellings.withColumn("key", author_keys("auteur"))
    authors = keyed.groupBy("key").agg(F.max_by("auteur", F.struct("n_rows", "auteur")).alias("auteur_retenu"), F.sum("copies").alias("total_author"))
    return keyed.join(authors, "key").select("auteur", "n_rows", "auteur_retenu", "total_author")
