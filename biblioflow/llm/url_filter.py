"""Allow or block web addresses by rules, and by the words in their names.

Explicit rules come first.  Every other address is judged by a multinomial
naive Bayes model that learned from the addresses the rules decide.  Its
words are found by Viterbi search: a run-together host name is split into
the likeliest sequence of words, by their frequency in page text.  Each
distinct name is split once, with the counts of just those words that occur
in it, so every word of the pages counts and no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.llm.common import stored
from biblioflow.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Verdict, host and path start; a host covers its subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Longest word of the segmentation model.
LONGEST_WORD = 20
UNKNOWN, NUMBER = "?", "#"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def fitting_rule(rules: tuple[tuple[str, str, str], ...], host: Column, path: Column) -> Column:
    """Rule (``host`` and path start as one text) and verdict of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda rule: (len(rule[1] + rule[2]), rule)):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Likeliest words of a run-together name, by their ``counts`` among ``total`` words; letters in no word form one ``?`` each run."""
    unknown = log(total + 1) + log(10)
    best: list[tuple[float, int, str]] = [(0.0, 0, "")]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1][0] + unknown, end - 1, UNKNOWN)]
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            if word in counts:
                options.append((best[start][0] + log((total + 1) / counts[word]), start, word))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        _, end, word = best[end]
        if not (word == UNKNOWN and words and words[-1] == UNKNOWN):
            words.append(word)
    return words[::-1]


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """``word`` and ``n`` for every word in a column of page sources, markup left out."""
    visible = F.regexp_replace(F.lower(column), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = texts.select(F.explode(F.split(visible, r"[^\p{L}]+")).alias("word"))
    return words.where((F.length("word") > 0) & (F.length("word") <= LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name`` and its ``words`` for each distinct ``name``, by the ``counts`` (``word``, ``n``) of all words."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    starts = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))
    inside = starts.select("name", F.explode(F.transform(lengths, lambda n: F.substring("name", F.col("start"), n))).alias("word"))
    known = inside.join(counts, "word").groupBy("name").agg(F.collect_set(F.struct("word", "n")).alias("known"))

    @F.arrow_udf("array<string>")
    def split(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for held, known in batches:
            found = ({entry["word"]: entry["n"] for entry in entries or ()} for entries in known.to_pylist())
            yield pa.array([split_name(name, own, total) for name, own in zip(held.to_pylist(), found)], pa.list_(pa.string()))

    words = F.when(F.col("name") == NUMBER, F.array(F.lit(NUMBER))).otherwise(split("name", "known"))
    return names.join(known, "name", "left").select("name", words.alias("words"))


def judge_urls(pages: DataFrame, counts: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each row of ``pages`` (``page_id``, ``url``).

    ``counts`` (``word``, ``n``) are those of :func:`word_counts`.  ``score``
    is the model's log odds for allowing; from 0 on an address without a
    rule is allowed, so it is when no rule decided any address.  Null and
    malformed addresses have an empty host and path.  Repeated rows are
    judged alike and all returned; other columns are not read.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("found", fitting_rule(rules, F.col("host"), F.col("path")))

    def marked(mark: str, text: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(r"\p{L}+|\p{Nd}+"), F.lit(0))
        return F.transform(found, lambda name: F.concat(F.lit(mark), F.regexp_replace(name, r"^\p{Nd}+$", NUMBER)))

    def rows_with(verdict: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("verdict") == verdict, F.col("rows"))), F.lit(0)).alias(verdict)

    # Addresses and names are counted first, so a frequent one is one row from here on.
    addresses = stored(ruled.groupBy("host", "path").agg(F.first("found.verdict").alias("verdict"), F.count("*").alias("rows")), "addresses")
    placed = addresses.withColumn("placed", F.explode(F.concat(marked("h:", F.col("host")), marked("p:", F.lower("path")))))
    names = stored(placed.groupBy("placed").agg(rows_with("allow"), rows_with("block")).withColumn("name", F.expr("substring(placed, 3)")), "names")
    words = names.join(split_names(names.select("name").distinct(), counts), "name")
    place = F.substring("placed", 1, 2)
    tokens = stored(words.select("placed", "allow", "block", F.explode(F.transform("words", lambda word: F.concat(place, word))).alias("token")), "tokens")
    seen = tokens.groupBy("token").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")).where("allow + block > 0")

    size = seen.agg(F.count("*").alias("kinds"), *(F.coalesce(F.sum(kind), F.lit(0)).alias(kind) for kind in ("allow", "block"))).first()
    decided = addresses.agg(rows_with("allow"), rows_with("block")).first()
    totals = {kind: size[kind] + size["kinds"] + 1 for kind in ("allow", "block")}
    prior = log((decided["allow"] + 1) / (decided["block"] + 1))
    odds = F.log((F.coalesce("allow", F.lit(0)) + 1) / totals["allow"]) - F.log((F.coalesce("block", F.lit(0)) + 1) / totals["block"])
    of_name = tokens.select("placed", "token").join(seen, "token", "left").groupBy("placed").agg(F.sum(odds).alias("odds"))
    of_address = placed.select("host", "path", "placed").join(of_name, "placed").groupBy("host", "path").agg(F.sum("odds").alias("odds"))

    # Sums differ in their last digits with the order of rows; rounding keeps verdicts the same in every run.
    score = F.round(F.coalesce("odds", F.lit(0.0)) + prior, 9) if any(decided) else F.lit(0.0)
    judged = ruled.join(of_address, ["host", "path"], "left").withColumn("score", score)
    model = F.when(F.col("score") >= 0, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", model).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, stored(word_counts(pages, "html"), "word-counts"))
