"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  A run of three
letters is the product of its letters' vectors, each first rotated by its
place in the run, and a document is the sum over its runs.  A language's
prototype is the sum of its documents' unit vectors; a document gets the
language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.llm.common import bounded_sample, in_fold
from biblioflow.sources.tables import read_table

DIMENSIONS = 1024
RUN = 3
LETTER_SLOTS = 128
#: Characters worked on at once; bounds the memory of one step.
CHUNK_CHARS = 2_000_000
UNDETERMINED = "und"


class LetterProfiles:
    """Document vectors from letter runs; words are separated by one blank slot."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = 7):
        random = np.random.default_rng(seed)
        letters = random.choice(np.array([-1, 1], dtype=np.int8), size=(LETTER_SLOTS, dimensions))
        self.rotated = [np.roll(letters, RUN - 1 - place, axis=1) for place in range(RUN)]
        self.dimensions = dimensions
        self.slots = np.full(0x110000, -1, dtype=np.int16)
        self.seen = np.zeros(LETTER_SLOTS**RUN, dtype=bool)
        self.position = np.zeros(LETTER_SLOTS**RUN, dtype=np.int32)

    def _slots_of(self, codes: np.ndarray) -> np.ndarray:
        slots = self.slots[codes]
        if slots.min(initial=0) < 0:
            for code in np.unique(codes[slots < 0]):
                own = code if code < LETTER_SLOTS else 1 + int(code) * 2654435761 % 89  # below the slots of a-z
                self.slots[code] = own if chr(code).isalpha() else 0
            slots = self.slots[codes]
        return slots.astype(np.int32)

    def vectors(self, texts: list[str]) -> np.ndarray:
        """One unit vector per text; all zeros where a text has no letter."""
        lowered = [text.lower() for text in texts]
        codes = np.frombuffer(" ".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        owner = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in lowered])
        slots = self._slots_of(codes)
        keep = np.ones(len(slots), dtype=bool)
        keep[1:] = (slots[1:] != 0) | (slots[:-1] != 0)
        slots, owner = slots[keep], owner[keep]
        out = np.zeros((len(texts), self.dimensions), dtype=np.float32)
        if len(slots) < RUN:
            return self._single(slots, owner, out)
        runs = (slots[:-2] * LETTER_SLOTS + slots[1:-1]) * LETTER_SLOTS + slots[2:]
        inside = owner[:-2] == owner[2:]
        runs, owners = runs[inside], owner[:-2][inside]
        self.seen[runs] = True
        distinct = np.flatnonzero(self.seen)
        self.seen[distinct] = False
        self.position[distinct] = np.arange(len(distinct))
        counts = np.bincount(owners * len(distinct) + self.position[runs], minlength=len(texts) * len(distinct))
        places = (distinct >> 14, distinct >> 7 & 127, distinct & 127)
        bound = self.rotated[0][places[0]] * self.rotated[1][places[1]] * self.rotated[2][places[2]]
        out += counts.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)
        return self._single(slots, owner, out)

    def _single(self, slots: np.ndarray, owner: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Texts too short for a run use their letters' own vectors; then all are scaled to length one."""
        short = np.flatnonzero(~out.any(axis=1))
        if len(short):
            chosen = np.isin(owner, short) & (slots > 0)
            np.add.at(out, owner[chosen], self.rotated[-1][slots[chosen]])
        length = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, length, out=np.zeros_like(out), where=length > 0)


def chunks(texts: list[str], most: int = CHUNK_CHARS, rows: int = 256) -> Iterator[list[str]]:
    """Successive slices of ``texts`` of at most ``rows`` texts and about ``most`` characters."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text) > most or i - start == rows):
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


def learn_prototypes(labelled: DataFrame, per_language: int = 4_000) -> tuple[list[str], np.ndarray]:
    """Languages, sorted, and their prototype vectors, from columns ``text`` and ``lang``.

    At most about ``per_language`` documents of each language are read.
    """
    usable = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sample = bounded_sample(usable, "lang", F.col("text"), per_language)

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles, sums = LetterProfiles(), {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for part in chunks(list(texts)):
                    sums[lang] = sums.get(lang, 0) + profiles.vectors(part).sum(axis=0, dtype=np.float64)
        for lang, vector in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(len(vector)), "value": vector})

    parts = sample.mapInPandas(bundle, "lang string, place int, value double")
    summed = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas()
    if summed.empty:
        return [], np.zeros((0, DIMENSIONS), dtype=np.float32)
    table = summed.pivot(index="lang", columns="place", values="value").sort_index()
    prototypes = table.to_numpy(dtype=np.float32)
    length = np.linalg.norm(prototypes, axis=1, keepdims=True)
    return list(table.index), prototypes / np.where(length > 0, length, 1)


def identify_languages(documents: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, at least 0) for each row of ``documents``.

    A text that is null or has no letter gets ``und`` and 0, as does every
    text when no language was learned.  Equal cosines go to the language
    that sorts first.  Other columns are not read.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiles = LetterProfiles()
        for batch in batches:
            names, scores = [], []
            for part in chunks(["" if text is None else text for text in batch]):
                vectors = profiles.vectors(part)
                known = vectors.any(axis=1) if languages else np.zeros(len(part), dtype=bool)
                cosines = vectors @ prototypes.T if languages else np.zeros((len(part), 1))
                best = cosines.argmax(axis=1)
                names += [languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
                scores += list(np.where(known, cosines.max(axis=1).clip(0, 1), 0.0).astype(float))
            yield pd.DataFrame({"lang": names, "score": scores})

    found = documents.select("doc_id", predict("text").alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    languages, prototypes = learn_prototypes(documents.where(~held_out))
    found = identify_languages(documents, languages, prototypes)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
