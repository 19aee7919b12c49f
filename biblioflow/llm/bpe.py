"""Byte-pair encoding by a tokenization automaton, and decoding.

The automaton reads tokens.  It starts with one arc per byte and grows by
one gadget for each merge of ``a`` and ``b`` into ``c``: wherever ``a`` may
stand, ``c`` may stand too, what may follow ``c`` is what may follow ``b``,
and ``b`` may no longer follow ``a``.  After the last merge exactly one
path through it spells any given word, and the labels of that path's arcs
are the word's tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioflow.llm.common import texts_of
from biblioflow.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
#: White space as Unicode defines it (Python's own class holds more).
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words and arcs that a task remembers, and the longest word among them.
REMEMBERED = 300_000
REMEMBERED_LENGTH = 64
REMEMBERED_ARCS = 500_000
#: Tokens in one output batch.
BATCH_TOKENS = 2_000_000
#: Later than every merge.
NEVER = 1 << 60


def byte_characters() -> dict[str, int]:
    """Printable stand-in characters of byte-level vocabularies and their bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


@lru_cache(2)
def word_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """The split into words of this family of vocabularies: contractions, letters, numbers, signs, spaces.

    Classes up to ``last``; those within 16 bits are looked up much faster.
    """
    classes = {"L": [], "N": []}
    for kind, codes in groupby(range(last + 1), lambda code: unicodedata.category(chr(code))[0]):
        if kind in classes:
            first, *rest = codes
            classes[kind].append(f"\\U{first:08x}-\\U{rest[-1] if rest else first:08x}")
    letters, numbers = "".join(classes["L"]), "".join(classes["N"])
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACES}{letters}{numbers}]+"
        f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )


class TokenizationAutomaton:
    """The automaton of one vocabulary; states are named by the token last read.

    Gadgets share what they copy: a token keeps the pair it was merged
    from and the step of its merge, and an arc is looked up through the
    copies once and then kept in the transition table.
    """

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]], specials: dict[str, int]):
        self.tokens = tokens
        self.specials = specials
        self.labels = {number: token for token, number in tokens.items()}
        self.labels.update({number: text.encode() for text, number in specials.items()})
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for step, (left, right) in enumerate(merges):
            self._gadget(step, tokens[left], tokens[right], tokens[left + right])
        #: Tokens on some path; the rest can never be read.
        self.readable = {t: i for t, i in tokens.items() if len(t) == 1 or i in self.parts}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.branches, self.shorter = self._spelling(self.readable)
        self.widest = max(map(len, self.readable), default=0)
        self.special = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
        self.known: dict[str, tuple[int, ...]] = {}

    @classmethod
    def from_json(cls, vocabulary: str) -> TokenizationAutomaton:
        """Compile the vocabulary and merges in the content of a ``tokenizers`` JSON file."""
        content, to_byte = json.loads(vocabulary), byte_characters()

        def as_bytes(text: str) -> bytes:
            return bytes(to_byte[char] for char in text)

        specials = {entry["content"]: entry["id"] for entry in content["added_tokens"]}
        tokens = {as_bytes(t): i for t, i in content["model"]["vocab"].items() if t not in specials}
        pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in content["model"]["merges"])
        return cls(tokens, [(as_bytes(a), as_bytes(b)) for a, b in pairs], specials)

    def _gadget(self, step: int, left: int, right: int, merged: int) -> None:
        """Add the arcs of ``merged`` by copying, and cut the arc from ``left`` to ``right``."""
        if merged not in self.parts and self._resolve(left, right, step):
            self.parts[merged] = (left, right)
            self.made[merged] = step
        self.cut.setdefault((left, right), step)

    def arc(self, last: int, following: int) -> bool:
        """Whether ``following`` may be read in the state after ``last``."""
        key = (last, following)
        if key not in self.arcs:
            self.arcs[key] = self._resolve(last, following, NEVER)
        return self.arcs[key]

    def _resolve(self, last: int, following: int, until: int) -> bool:
        """Follow the copies back, newest first; the arc exists unless a step before its copy had cut it."""
        while self.cut.get((last, following), NEVER) >= until:
            ended, began = self.made.get(last, -1), self.made.get(following, -1)
            if ended < 0 and began < 0:
                return True
            if ended > began:
                until, last = ended, self.parts[last][1]
            else:
                # The cut of a merge comes before the copies of its own token.
                until, following = began + 1, self.parts[following][0]
        return False

    @staticmethod
    def _spelling(readable: dict[bytes, int]) -> tuple[dict, dict[int, int]]:
        """A trie over the labels, with the longest token so far at each branch, and each token's next shorter beginning."""
        branches: dict = {}
        shorter = {}
        for label, token in sorted(readable.items()):
            node, held = branches, -1
            for byte in label[:-1]:
                if byte not in node:
                    node[byte] = ({}, held)
                node, held = node[byte]
            node[label[-1]] = ({}, token)
            shorter[token] = held
        return branches, shorter

    def _longest(self, word: bytes, start: int) -> int:
        """The longest token that ``word`` holds at ``start``."""
        node, token = self.branches, -1
        for byte in word[start : start + self.widest]:
            branch = node.get(byte)
            if branch is None:
                break
            node, token = branch
        return token

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """Labels of the one path that spells ``word``, long arcs tried first.

        A beginning of the word has one path only, so a place from which
        the end was not reached is never entered again.
        """
        labels, shorter, arcs = self.labels, self.shorter, self.arcs
        path: list[int] = []
        closed: set[int] = set()
        place, token = 0, self._longest(word, 0)
        while place < len(word):
            while token >= 0:
                after = place + len(labels[token])
                if after not in closed:
                    if not path:
                        break
                    allowed = arcs.get((path[-1], token))
                    if self.arc(path[-1], token) if allowed is None else allowed:
                        break
                token = shorter[token]
            if token >= 0:
                path.append(token)
                place = after
                token = self._longest(word, place)
            else:
                closed.add(place)
                token = path.pop()
                place -= len(labels[token])
                token = shorter[token]
        return tuple(path)

    @staticmethod
    def split(text: str) -> list[str]:
        """Words of ``text``, white space kept."""
        short = len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
        return word_pattern(0xFFFF if short else sys.maxunicode).findall(text)

    def _learn(self, words: set[str]) -> None:
        """Remember the tokens of ``words``, except for very long ones."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.arcs) > REMEMBERED_ARCS:
            self.arcs.clear()
        for word in words:
            if len(word) <= REMEMBERED_LENGTH:
                self.known[word] = self.encode_word(word.encode("utf-8", "replace"))

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; the text of a special token is that token."""
        pieces = self.special.split(text) if self.special else [text]
        out: list[int] = []
        for piece in pieces:
            if piece in self.specials:
                out.append(self.specials[piece])
                continue
            words = self.split(piece)
            found = list(map(self.known.get, words))
            if None in found:
                self._learn({word for word, tokens in zip(words, found) if tokens is None})
                found = [self.known.get(w) or self.encode_word(w.encode("utf-8", "replace")) for w in words]
            out.extend(chain.from_iterable(found))
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that the ids' labels spell; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(2)
def compiled(vocabulary: str) -> TokenizationAutomaton:
    """The automaton of a vocabulary file's content, compiled once in each Python process."""
    return TokenizationAutomaton.from_json(vocabulary)


def encode_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (token ids of the whole text) for each row of ``documents``.

    Null and empty texts have no tokens.  Other columns are not read.
    ``vocabulary`` is the content of a ``tokenizers`` JSON file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(vocabulary)
        for batch in batches:
            start, encoded, size = 0, [], 0
            for end, text in enumerate(texts_of(batch["text"]), 1):
                encoded.append(np.array(automaton.encode(text or ""), dtype=np.int32))
                size += len(encoded[-1])
                if size > BATCH_TOKENS or end == batch.num_rows:
                    ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
                    ids = pa.ListArray.from_arrays(ends, np.concatenate(encoded))
                    yield pa.record_batch([batch["doc_id"][start:end], ids], ["doc_id", "ids"])
                    start, encoded, size = end, [], 0

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decoded_text(vocabulary: str):
    """A column function from token ids to the text they spell; null ids give null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        automaton = compiled(vocabulary)
        flat, ends = ids.flatten().to_numpy(), np.cumsum([0, *(n or 0 for n in ids.value_lengths().to_pylist())])
        texts = [automaton.decode(flat[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))

    return decode


def read_vocabulary(folder: str | None = None) -> str:
    """Content of the vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def round_trip_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 digests of the token ids (decimal, joined by commas) and of the text they decode to.

    Encodes and decodes in one pass, so token ids never leave their task.
    Null and empty texts have no tokens.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(vocabulary)
        for batch in batches:
            sizes, of_ids, of_texts = [], [], []
            for text in texts_of(batch["text"]):
                ids = automaton.encode(text or "")
                sizes.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
                of_texts.append(hashlib.sha256(automaton.decode(ids).encode()).hexdigest())
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(digest, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the tokens and the decoded text of every document."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), read_vocabulary())
