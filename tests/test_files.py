"""File readers: line numbers across splits, CSV quoting, header binding."""

import csv
import os

from biblioflow.sources.csv_catalogue import CATALOGUE_COLUMNS, read_catalogue_typed, read_raw_catalogue
from biblioflow.sources.lines import read_lines
from tests.conftest import rows

# Made-up catalogue lines with quotes, commas, padding and Unicode spaces.
CELLS = [
    ["9780000000001", 'Le "grand" livre, tome 1', "Auteur, Un", "Roman", "2020-01-31", "3", "Branche A"],
    ["\t0001 ", "  titre  ", "", "Essai", "2021-02-30", " 4 ", "Branche B"],
    ["", "Titre ", "Autre", "essai", "", "-1", ""],
    ["978X", "a", "b", "c", "2019-12-01", "3.0", "d"],
]


def _write_csv(path, order, cells):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        out = csv.writer(fh, lineterminator="\n")
        out.writerow(order)
        for row in cells:
            by_name = dict(zip(CATALOGUE_COLUMNS, row))
            out.writerow([by_name[c] for c in order])


def test_typed_and_raw_catalogue_readers(spark, scratch):
    _write_csv(os.path.join(scratch, "in", "a.csv"), CATALOGUE_COLUMNS, CELLS)
    reordered = list(reversed(CATALOGUE_COLUMNS))
    _write_csv(os.path.join(scratch, "in", "sub", "b.csv"), reordered, CELLS[:2])
    typed = {(r.source_file, r.line_no): r for r in read_catalogue_typed(spark, os.path.join(scratch, "in")).collect()}
    first = typed[("a.csv", 2)]
    assert first.titre == 'Le "grand" livre, tome 1' and first.auteur == "Auteur, Un" and first.nb_exemplaires == 3
    second = typed[("a.csv", 3)]
    assert second.isbn == "\t0001 " and second.auteur is None and second.date_publication is None and second.nb_exemplaires is None
    assert typed[("a.csv", 4)].nb_exemplaires == -1 and typed[("a.csv", 5)].nb_exemplaires is None
    raw = read_raw_catalogue(spark, os.path.join(scratch, "in"))
    got = {(r.source_file, r.line_no): r for r in raw.collect()}
    for (name, cells) in (("a.csv", CELLS), ("sub/b.csv", CELLS[:2])):
        for i, row in enumerate(cells):
            r = got[(name, i + 2)]
            assert [getattr(r, c) for c in CATALOGUE_COLUMNS] == [v if v != "" else None for v in row]
    assert sorted(r.file_order for r in got.values()) == list(range(1, 7))
    assert got[("sub/b.csv", 2)].file_order == 5


def test_line_numbers_survive_file_splits(spark, scratch):
    root = os.path.join(scratch, "text")
    os.makedirs(os.path.join(root, "d"))
    # Made-up lines: blanks, white space only and Unicode separators that do not end a line.
    lines = [f"ligne {i} \x1c fin" if i % 7 else "   " for i in range(5000)] + [""]
    with open(os.path.join(root, "d", "big.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(root, "small.txt"), "w", encoding="utf-8") as fh:
        fh.write("a\n\nb\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = rows(read_lines(spark, root))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [("d/big.txt", i + 1, v) for i, v in enumerate(lines)] + [("small.txt", 1, "a"), ("small.txt", 2, ""), ("small.txt", 3, "b")]
    assert got == sorted(expected, key=repr)


def test_file_names_with_spaces_and_signs_come_back_as_written(spark, scratch):
    root = os.path.join(scratch, "named")
    names = ["sous dossier/été 1.txt", "x%41.txt", "a+b.txt"]
    for name in names:
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write("ligne\n")
    assert sorted(r.file_name for r in read_lines(spark, root).collect()) == sorted(names)
