"""Toxicity by a misspelling-tolerant lexicon and the words around each match.

The lexicon is learned from labelled documents: whole words and word
beginnings that toxic documents use and clean ones do not.  It is stored
as a trie and walked together with a Levenshtein automaton, so one pass
over a word finds every term within the allowed number of edits.  Matches
inside quotation marks or next to words of reporting weigh less than
abuse, and the weights of a window of words add up to the window's score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.llm.common import bounded_sample, in_fold, sampled_texts, texts_of
from biblioflow.sources.tables import read_table

TOXIC_FROM = 0.7
WORD = re.compile(r"[^\W_]+")
SHORTEST_START, LONGEST_START = 3, 7
#: Marks that open or close a quotation.
QUOTE_MARKS = "\"“”„«»‹›"
#: Words that tell of speech rather than speak, in the languages of the corpus.
REPORTING = frozenset(
    "said says wrote called quoted quote term word slur insult dit écrit appelé mot insulte sagte schrieb "
    "nannte wort beleidigung dijo escribió llamó palabra insulto".split()
)
QUOTED_WEIGHT = 0.15
#: Words on either side of a match that belong to its window.
WINDOW = 8
#: Words remembered as matching nothing, per task.
REMEMBERED = 500_000
#: A term occurs in toxic documents at least this much more often than in clean ones.
TELLING = 20
#: Innocent neighbours from which on a term has to be spelled exactly.
CROWDED = 3


@dataclass(frozen=True)
class Lexicon:
    """Terms with their weights; ``starts`` match every word that begins with them."""

    words: dict[str, float] = field(default_factory=dict)
    starts: dict[str, float] = field(default_factory=dict)
    #: Words near a term that clean documents use themselves.
    innocent: frozenset[str] = frozenset()
    #: Terms with so many innocent neighbours that only their own spelling counts.
    exact: frozenset[str] = frozenset()

    def edits_allowed(self, term: str) -> int:
        """One misspelling from five letters on, two from nine."""
        return 0 if len(term) < 5 or term in self.exact else 1 if len(term) < 9 else 2


class LexiconAutomaton:
    """Levenshtein automata of all terms, intersected with the lexicon's trie.

    A state is a set of (trie node, edits left, word so far was a start);
    states and their transitions are made when first needed, so a word
    costs one table lookup per letter.
    """

    def __init__(self, lexicon: Lexicon):
        self.children: list[dict[str, int]] = [{}]
        self.word_weight: list[float] = [0.0]
        self.start_weight: list[float] = [0.0]
        self.most_edits: list[int] = [0]
        for terms, weights in ((lexicon.words, self.word_weight), (lexicon.starts, self.start_weight)):
            for term, weight in terms.items():
                edits = lexicon.edits_allowed(term) if weights is self.word_weight else 0
                node = 0
                for char in term:
                    self.most_edits[node] = max(self.most_edits[node], edits)
                    if char not in self.children[node]:
                        self.children[node][char] = len(self.children)
                        self.children.append({})
                        for column in (self.word_weight, self.start_weight, self.most_edits):
                            column.append(0)
                    node = self.children[node][char]
                self.most_edits[node] = max(self.most_edits[node], edits)
                weights[node] = max(weights[node], weight)
        self.allowed = {self._node(term): lexicon.edits_allowed(term) for term in lexicon.words}
        self.innocent = lexicon.innocent
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.ends: list[float] = []
        self.begun: list[float] = []
        self.first = self._number(self._closure({(0, 0)}))

    def _node(self, term: str) -> int:
        node = 0
        for char in term:
            node = self.children[node][char]
        return node

    def _closure(self, pairs: set[tuple[int, int]]) -> frozenset:
        """Add the nodes reached by leaving out letters of a term."""
        found, todo = set(pairs), list(pairs)
        while todo:
            node, edits = todo.pop()
            for child in self.children[node].values():
                if edits + 1 <= self.most_edits[child] and (child, edits + 1) not in found:
                    found.add((child, edits + 1))
                    todo.append((child, edits + 1))
        return frozenset(found)

    def _number(self, state: frozenset) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            self.ends.append(max((self.word_weight[n] for n, e in state if e <= self.allowed.get(n, -1)), default=0.0))
            self.begun.append(max((self.start_weight[n] for n, e in state if e == 0), default=0.0))
        return self.numbers[state]

    def _move(self, number: int, char: str) -> int:
        reached = set()
        for node, edits in self.states[number]:
            child = self.children[node].get(char)
            if child is not None:
                reached.add((child, edits))
            if edits < self.most_edits[node]:
                reached.add((node, edits + 1))
                reached.update((c, edits + 1) for c in self.children[node].values() if edits < self.most_edits[c])
        to = self._number(self._closure(reached)) if reached else -1
        self.moves[number][char] = to
        return to

    def weight(self, word: str) -> float:
        """Weight of the best term that ``word`` matches; 0 without a match."""
        state, begun = self.first, 0.0
        for char in word:
            to = self.moves[state].get(char)
            state = self._move(state, char) if to is None else to
            if state < 0:
                return begun
            if self.begun[state] > begun:
                begun = self.begun[state]
        return max(begun, 0.0 if word in self.innocent else self.ends[state])


class ToxicityScorer:
    """Scores whole texts; remembers words that match nothing."""

    def __init__(self, lexicon: Lexicon):
        self.automaton = LexiconAutomaton(lexicon)
        self.clean: set[str] = set()

    def matches(self, lowered: str) -> dict[str, float]:
        """The matching words of a lower-case text with their weights."""
        fresh = set(WORD.findall(lowered)) - self.clean
        found = {word: weight for word in fresh if (weight := self.automaton.weight(word)) > 0}
        if len(self.clean) > REMEMBERED:
            self.clean.clear()
        self.clean.update(fresh - found.keys())
        return found

    def score(self, text: str) -> tuple[float, int]:
        """The largest window score, from 0 to 1, and the number of matches."""
        lowered = text.lower()
        found = self.matches(lowered)
        if not found:
            return 0.0, 0
        places, weights, quoted, position, previous = [], [], 0, 0, 0
        recent: int = -WINDOW - 1
        for match in WORD.finditer(lowered):
            word = match.group()
            gap = lowered[previous : match.start()]
            previous = match.end()
            quoted = (quoted + sum(gap.count(mark) for mark in QUOTE_MARKS)) % 2 if "\n" not in gap else 0
            if word in REPORTING:
                recent = position
            if word in found:
                told = quoted or position - recent <= WINDOW // 2
                places.append(position)
                weights.append(found[word] * (QUOTED_WEIGHT if told else 1.0))
            position += 1
        before = np.concatenate([[0.0], np.cumsum(weights)])
        at = np.array(places)
        sums = before[np.searchsorted(at, at + WINDOW, side="right")] - before[np.searchsorted(at, at - WINDOW)]
        return float(1 - np.exp(-sums.max())), len(places)


def _terms(text: str) -> tuple[set[str], set[str]]:
    words = set(WORD.findall(text.lower()))
    starts = {word[:size] for word in words for size in range(SHORTEST_START, LONGEST_START + 1) if len(word) > size}
    return {word for word in words if len(word) >= SHORTEST_START}, starts


def learn_lexicon(documents: DataFrame, labels: DataFrame, per_class: int = 20_000, support: float = 0.005) -> Lexicon:
    """Learn terms from ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    About ``per_class`` documents of either label are read.  A term must
    occur in toxic documents and practically never in clean ones; terms
    are taken greedily by the toxic documents they explain, where each
    further term counts half for a document, until a term explains less
    than the share ``support`` of them (at least one and a half documents).
    """
    known = documents.select("doc_id").join(
        labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id"
    )
    ids = bounded_sample(known, "toxic", F.col("doc_id"), per_class)
    sample = sampled_texts(documents, ids).where("text IS NOT NULL")
    n_toxic = sample.where("toxic = 1").count()
    if not n_toxic:
        return Lexicon()
    least = max(2, int(support * n_toxic))

    def toxic_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in texts_of(batch["text"]):
                words, starts = _terms(text)
                counts.update(words)
                counts.update(f"{start}*" for start in starts)
        yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    counted = sample.where("toxic = 1").select("text").mapInArrow(toxic_terms, "term string, n long")
    summed = counted.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    frequent = {row["term"]: row["n"] for row in summed.collect()}
    candidates = frozenset(frequent)

    def clean_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in texts_of(batch["text"]):
                words, starts = _terms(text)
                counts.update(words & candidates)
                counts.update({f"{start}*" for start in starts} & candidates)
        yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    clean = sample.where("toxic = 0").select("text").mapInArrow(clean_terms, "term string, n long")
    used = {row["term"]: row["n"] for row in clean.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    telling = sorted(term for term, n in frequent.items() if TELLING * used.get(term, 0) <= n)

    def incidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(telling)}
        for batch in batches:
            held = []
            for text in texts_of(batch["text"]):
                words, starts = _terms(text)
                held.append(sorted(number[t] for t in [*words, *(f"{s}*" for s in starts)] if t in number))
            yield pa.record_batch([pa.array(held, pa.list_(pa.int32()))], ["terms"])

    rows = sample.where("toxic = 1").select("text").mapInArrow(incidence, "terms array<int>").toPandas()["terms"]
    chosen = _cover(telling, [np.asarray(terms, dtype=np.int64) for terms in rows], max(1.5, support * n_toxic))
    chosen = {term: float(-np.log1p(-(frequent[term] + 0.5) / (frequent[term] + used.get(term, 0) + 1))) for term in chosen}
    lexicon = Lexicon(
        {term: weight for term, weight in chosen.items() if not term.endswith("*")},
        {term[:-1]: weight for term, weight in chosen.items() if term.endswith("*")},
    )

    def near_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, found = ToxicityScorer(lexicon), set()
        for batch in batches:
            for text in texts_of(batch["text"]):
                found.update(scorer.matches(text.lower()))
        yield pa.record_batch([pa.array(sorted(found), pa.string())], ["word"])

    near = sample.where("toxic = 0").select("text").mapInArrow(near_terms, "word string").distinct()
    innocent = frozenset(row["word"] for row in near.collect()) - lexicon.words.keys()
    alone = {term: LexiconAutomaton(Lexicon({term: 1.0})) for term in lexicon.words}
    crowded = {term for term, automaton in alone.items() if sum(automaton.weight(w) > 0 for w in innocent) >= CROWDED}
    return Lexicon(lexicon.words, lexicon.starts, innocent, frozenset(crowded))


def _cover(terms: list[str], rows: list[np.ndarray], least: float) -> list[str]:
    """Greedy weighted cover of the toxic documents."""
    if not terms or not rows:
        return []
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    held = np.concatenate(rows)
    need = np.ones(len(rows))
    length = np.array([len(term) for term in terms])
    chosen: list[str] = []
    while len(chosen) < len(terms):
        gain = np.bincount(held, weights=need[owner], minlength=len(terms))
        best = int(np.lexsort((length, np.round(gain, 6)))[-1])
        if gain[best] < least:
            break
        chosen.append(terms[best])
        covered = owner[held == best]
        need[covered] /= 2
        keep = held != best
        owner, held = owner[keep], held[keep]
    return chosen


def toxicity(lexicon: Lexicon):
    """A column function from a text to its ``score`` (0 to 1) and ``n_matches``; null counts as empty."""

    @F.arrow_udf("score double, n_matches long")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ToxicityScorer(lexicon)
        for batch in batches:
            found = np.array([scorer.score(text or "") for text in texts_of(batch)]).reshape(-1, 2)
            yield pa.StructArray.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1].astype(np.int64))], ["score", "n_matches"])

    return score


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``n_matches`` for each row of ``documents``.

    Null and empty texts score 0, as every text does with an empty
    lexicon.  Whole texts are read; other columns are not.
    """
    found = documents.select("doc_id", toxicity(lexicon)("text").alias("found"))
    return found.select("doc_id", "found.score", "found.n_matches")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    lexicon = learn_lexicon(documents.where(~held_out), read_table(spark, data_dir, "labels"))
    scored = score_toxicity(documents, lexicon)
    toxic = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", toxic.alias("predicted"), "n_matches")
