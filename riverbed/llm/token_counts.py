"""Token counts of whole texts, without encoding most of them.

Which strings of a vocabulary encode alone as one token is proved beforehand, by merging the bytes of
each.  Pre-tokens among them count as one token at once; only the rest run through the merges, and
each of those once per worker as long as it is remembered.

A special token's string inside a text counts as that one token, and the text on either side of it is
split apart, as the tokenizer of the vocabulary does.  Nothing is added at the ends of a text.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.pretokens import FOLDER_VARIABLE, WordEncoder
from riverbed.session import configure
from riverbed.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 1024


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if printable, else the next from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class Merges:
    """The merges of a vocabulary, with tokens numbered in the order in which merges make them."""

    def __init__(self, model: bytes):
        described, letters = json.loads(model), byte_letters()
        known = dict(letters)
        self.made: dict[tuple[int, int], int] = {}
        for number, pair in enumerate(described["model"]["merges"], 256):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.made[known[left], known[right]] = number
            known.setdefault(left + right, number)
        self.strings = [bytes(letters[c] for c in token) for token in known]
        self.special = [token["content"] for token in described["added_tokens"]]

    def count(self, data: bytes) -> int:
        """Tokens that the merges leave of some bytes: the earliest merge first, of equals the leftmost."""
        made, size, count = self.made, len(data), len(data)
        tokens, after, before = list(data), list(range(1, size + 1)), list(range(-1, size))
        waiting = [(made[pair], n, *pair) for n, pair in enumerate(zip(data, data[1:])) if pair in made]
        heapify(waiting)
        while waiting:
            merged, here, left, right = heappop(waiting)
            there = after[here]
            if there >= size or tokens[here] != left or tokens[there] != right:
                continue
            tokens[here], tokens[there], count = merged, -1, count - 1
            beyond = after[here] = after[there]
            before[beyond] = here
            if beyond < size and (pair := (merged, tokens[beyond])) in made:
                heappush(waiting, (made[pair], here, *pair))
            if (previous := before[here]) >= 0 and (pair := (tokens[previous], merged)) in made:
                heappush(waiting, (made[pair], previous, *pair))
        return count

    def whole(self) -> tuple[str, ...]:
        """The vocabulary's strings that encode alone as one token."""
        proved = [data for data in self.strings if self.count(data) == 1]
        return tuple(text for data in proved if (text := data.decode(errors="ignore")).encode() == data)


class Counter:
    """Counts the tokens of whole texts."""

    def __init__(self, model: bytes, whole: tuple[str, ...]):
        merges, whole = Merges(model), frozenset(whole)
        self.words = WordEncoder(lambda pretoken: 1 if pretoken in whole else merges.count(pretoken.encode()), sum)
        self.special = re.compile("|".join(map(re.escape, merges.special)) or r"(?!)").split

    def count(self, text: str) -> int:
        parts = self.special(text)
        return len(parts) - 1 + sum(sum(self.words.parts(part)) for part in parts)


@lru_cache(2)
def counter(model: bytes, whole: tuple[str, ...]) -> Counter:
    """One counter per worker process and vocabulary, which keeps what it has counted."""
    return Counter(model, whole)


def read_model(path: str | None = None) -> bytes:
    """The tokenizer file, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ[FOLDER_VARIABLE], VOCABULARY), "rb") as file:
        return file.read()


def token_count(text: str, model: bytes) -> Column:
    """Tokens of a text column; a null text counts as empty."""
    whole = Merges(model).whole()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        own = counter(model, whole)
        return pa.array([own.count(value.as_py() or "") for value in texts], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, model: bytes, limit: int = LIMIT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and whether it has more than ``limit`` tokens."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    counted = docs.select(F.col(doc_id).alias("doc_id"), size.alias("n_bytes"), token_count(text, model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_lengths(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Token counts of all documents, and which exceed the context of a model."""
    return count_tokens(read_table(configure(spark), folder, "documents"), read_model(path))
