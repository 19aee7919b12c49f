"""Catalogue CSV files.

Files are read as lines first (so every line keeps its number and the
header of each file is known) and each line is then parsed with
``from_csv``: double quotes, doubled inner quotes, commas, tabs and
Unicode spaces inside fields survive, and nothing is trimmed.

Two regimes, as the catalogue jobs need them:

* :func:`read_catalogue_typed` binds the seven columns by position, skips
  each file's header, and types date and count strictly (a bad cell is
  NULL, the row is kept);
* :func:`read_raw_catalogue` keeps every cell as text and binds columns by
  the names in each file's own header, so files may order columns
  differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biblioflow.config import BROADCAST_MAX_ROWS
from biblioflow.functions import strict_date, strict_int
from biblioflow.sources.lines import read_lines, split_bound

CATALOGUE_COLUMNS = ["isbn", "titre", "auteur", "categorie", "date_publication", "nb_exemplaires", "bibliotheque"]

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

_N = len(CATALOGUE_COLUMNS)
_POSITIONAL = ", ".join(f"c{i} STRING" for i in range(_N))


def _parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = read_lines(spark, root, pattern="*.csv")
    return lines.select(
        F.col("file_name").alias("source_file"),
        "line_no",
        F.from_csv(F.col("value"), _POSITIONAL, CSV_OPTIONS).alias("_cells"),
    )


def _cell(i: int):
    return F.nullif(F.col(f"_cells.c{i}"), F.lit(""))


def read_catalogue_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalogue rows of every CSV file under ``root``, columns bound by position.

    ``source_file, line_no, isbn, titre, auteur, categorie,
    date_publication DATE, nb_exemplaires INT, bibliotheque``.  An empty
    field is NULL; the date must be exactly ``yyyy-MM-dd`` and a real day,
    the count exactly an optional sign then digits, else NULL.
    """
    data = _parsed_lines(spark, root).where(F.col("line_no") > 1)
    cells = {name: _cell(i) for i, name in enumerate(CATALOGUE_COLUMNS)}
    return data.select(
        "source_file",
        "line_no",
        cells["isbn"].alias("isbn"),
        cells["titre"].alias("titre"),
        cells["auteur"].alias("auteur"),
        cells["categorie"].alias("categorie"),
        strict_date(cells["date_publication"]).alias("date_publication"),
        strict_int(cells["nb_exemplaires"]).alias("nb_exemplaires"),
        cells["bibliotheque"].alias("bibliotheque"),
    )


def read_raw_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Untyped catalogue rows, columns bound by each file's header names.

    ``source_file, line_no, file_order, <seven cells as text>``.  Empty
    strings and NULL both read as NULL.  ``file_order`` is the line's rank
    in file order (by ``source_file`` then ``line_no``), from 1.
    """
    parsed = _parsed_lines(spark, root)
    headers = parsed.where(F.col("line_no") == 1).select(
        "source_file", F.array(*[F.col(f"_cells.c{i}") for i in range(_N)]).alias("_names")
    )
    data = parsed.where(F.col("line_no") > 1)
    # One row per file: lines before each file, for the file-order rank.
    per_file = data.groupBy("source_file").agg(F.count("*").alias("_n"))
    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    files = per_file.select("source_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")).join(
        headers, "source_file", "left"
    )
    # One row per file, and files never outnumber file splits.
    if split_bound(spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(root)) <= BROADCAST_MAX_ROWS:
        files = F.broadcast(files)
    bound = data.join(files, "source_file")
    values = F.array(*[_cell(i) for i in range(_N)])
    out = [
        "source_file",
        "line_no",
        (F.col("_before") + F.col("line_no") - 1).cast("bigint").alias("file_order"),
    ]
    for name in CATALOGUE_COLUMNS:
        idx = F.array_position(F.col("_names"), name).cast("int")
        out.append(F.when(idx > 0, F.element_at(values, idx)).alias(name))
    return bound.select(*out)
