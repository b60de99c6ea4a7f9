"""Byte-level BPE encoding by the last token of every prefix, and decoding.

A sequence of tokens is the BPE encoding of its bytes exactly if each two neighbours are the encoding
of theirs.  Hence one token only can end the encoding of a prefix: the one that fits behind the last
token of the prefix before it.  Storing that token for each prefix gives the encoding by walking back
from the end.  Bytes appended later only add entries, and after an edit the entries settle again as
soon as a stretch as long as the longest token is unchanged.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import cached_property, lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.pretokens import CACHED_LENGTH, FOLDER_VARIABLE, WordEncoder, split
from riverbed.session import configure
from riverbed.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"


class Vocabulary:
    """Tokens and their ranks, read from lines of a base64 token and its rank."""

    def __init__(self, lines: bytes):
        pairs = [line.split() for line in lines.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, self.ranks))
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.fits = lru_cache(1 << 18)(self._fits)
        for token, rank in sorted(self.ranks.items(), key=lambda item: item[1]):
            if len(token) > 1 and (halves := self._halves(token)):
                self.merged[halves], self.parts[rank] = rank, halves

    def _halves(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge gives ``token``: the only cut whose sides fit so far."""
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
            if left is not None and right is not None and max(left, right) < self.ranks[token] and self._fits(left, right):
                return left, right
        return None

    def _fits(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens apart when their bytes stand next to each other.

        Merges are undone from the latest one back.  At each point the tokens at the boundary must not
        merge with each other before the merge that next takes one of them in; of equal merges the
        one further left comes first.
        """
        left_taken = right_taken = len(self.tokens)
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < left_taken and across <= right_taken:
                return False
            if left > right and left in self.parts:
                left_taken, left = left, self.parts[left][1]
            elif right in self.parts:
                right_taken, right = right, self.parts[right][0]
            elif left in self.parts:
                left_taken, left = left, self.parts[left][1]
            else:
                return True


class PrefixTable:
    """The last token of every prefix of some bytes, kept up to date as the bytes change."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.replace(0, 0, data)

    def _extend(self, stop: int) -> None:
        data, last, longest = self.data, self.last, self.vocabulary.longest
        token_at, fits = self.vocabulary.ranks.get, self.vocabulary.fits
        for end in range(len(last), stop + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = token_at(data[start:end])
                if token is not None and (not start or fits(last[start], token)):
                    last.append(token)
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def append(self, data: bytes) -> None:
        self.replace(len(self.data), len(self.data), data)

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Put ``data`` in the place of the bytes from ``start`` to ``stop``."""
        old = self.last[stop + 1:]
        self.data = self.data[:start] + data + self.data[stop:]
        del self.last[start + 1:]
        edited = start + len(data)
        self._extend(edited)
        settled = 0
        for n, token in enumerate(old):
            self._extend(edited + n + 1)
            settled = settled + 1 if self.last[-1] == token else 0
            if settled == self.vocabulary.longest:
                self.last += old[n + 1:]
                break

    def ids(self) -> tuple[int, ...]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return tuple(reversed(found))


def encode_pretoken(vocabulary: Vocabulary, data: bytes) -> tuple[int, ...]:
    """The encoding of bytes that won't change, for which only the prefixes that matter are looked at.

    A prefix matters where a token could follow it up to a later end that matters.
    """
    if len(data) > CACHED_LENGTH:
        return PrefixTable(vocabulary, data).ids()
    token_at, fits, last = vocabulary.ranks.get, vocabulary.fits, {}

    def last_token(end: int) -> int:
        for start in range(end):
            token = token_at(data[start:end])
            if token is not None and (not start or fits(last[start] if start in last else last_token(start), token)):
                last[end] = token
                return token
        raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    found, end = [], len(data)
    while end:
        found.append(last[end] if end in last else last_token(end))
        end -= len(vocabulary.tokens[found[-1]])
    return tuple(reversed(found))


class Encoder:
    """Encodes whole texts.  What it keeps of words and pre-tokens are the bytes of their ids, which take little memory."""

    def __init__(self, lines: bytes):
        self.vocabulary = Vocabulary(lines)
        self.words = WordEncoder(lambda pretoken: array("i", encode_pretoken(self.vocabulary, pretoken.encode())).tobytes(),
                                 b"".join)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(self.words.parts(text)), np.int32)

    @cached_property
    def tokens(self) -> pa.BinaryArray:
        return pa.array(self.vocabulary.tokens, pa.binary())


class EditedText:
    """The encoding of a text that is edited: an edit encodes the pre-tokens around it and no others."""

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self.vocabulary, self.pretokens, self.encoded = vocabulary, [], []
        self.replace(0, 0, text)

    def replace(self, start: int, stop: int, text: str) -> None:
        """Put ``text`` in the place of the characters from ``start`` to ``stop``."""
        ends = list(accumulate(map(len, self.pretokens)))
        # Where a pre-token ends depends on no more than the next two characters.
        first = next((n for n, end in enumerate(ends) if end + 2 >= start), len(ends))
        after = next((n for n, end in enumerate(ends) if end >= stop), len(ends) - 1) + 1
        begin = ends[first - 1] if first else 0
        old = "".join(self.pretokens[first:after])
        changed = split(old[:start - begin] + text + old[stop - begin:] + "".join(self.pretokens[after:]))
        kept, tail = 0, self.pretokens[after:]
        while kept < min(len(tail), len(changed)) and tail[-1 - kept] == changed[-1 - kept]:
            kept += 1
        changed = changed[:len(changed) - kept]
        rest = len(self.pretokens) - kept
        self.pretokens[first:rest] = changed
        self.encoded[first:rest] = [PrefixTable(self.vocabulary, p.encode()).ids() for p in changed]

    def ids(self) -> list[int]:
        return list(chain.from_iterable(self.encoded))


@lru_cache(2)
def encoder(lines: bytes) -> Encoder:
    """One encoder per worker process and vocabulary, which keeps what it has encoded."""
    return Encoder(lines)


def read_vocabulary(path: str | None = None) -> bytes:
    """The vocabulary file, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ[FOLDER_VARIABLE], VOCABULARY), "rb") as file:
        return file.read()


def encode_texts(texts: pa.StringArray, encoder: Encoder) -> pa.ListArray:
    ids = [encoder.encode(value.as_py() or "") for value in texts]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def encode_text(text: str, vocabulary: bytes) -> Column:
    """Token ids of a text column; a null text counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, encoder(vocabulary))

    return encode(text)


def encode_and_decode(text: str, vocabulary: bytes) -> Column:
    """``ids`` of a text column and the bytes they are ``decoded`` to, by one Python process per task."""

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def encode(texts: pa.Array) -> pa.Array:
        own = encoder(vocabulary)
        ids = encode_texts(texts, own)
        return pa.StructArray.from_arrays([ids, decode_lists(ids, own.tokens)], ["ids", "decoded"])

    return encode(text)


def decode_lists(rows: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    """The bytes of each list of token ids.

    The tokens taken in order already lie end to end in one buffer, so only the ends of the rows are set.
    """
    taken = tokens.take(rows.flatten())
    ends = np.concatenate([[0], np.cumsum(rows.value_lengths().to_numpy())])
    within = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset:] if len(taken) else np.zeros(1, np.int32)
    offsets = pa.py_buffer(np.ascontiguousarray(within[ends], np.int32))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, taken.buffers()[2] or pa.py_buffer(b"")])


def decode_ids(ids: str, vocabulary: bytes) -> Column:
    """The bytes that a column of token ids stands for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        return decode_lists(rows, encoder(vocabulary).tokens)

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def encode_documents(docs: DataFrame, vocabulary: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id and ids, the tokens of its whole text."""
    return docs.select(F.col(doc_id).alias("doc_id"), encode_text(text, vocabulary).alias("ids"))


def document_tokens(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    vocabulary = read_vocabulary(path)
    docs = read_table(configure(spark), folder, "documents")
    return docs.select("doc_id", encode_and_decode("text", vocabulary).alias("e")).select(
        "doc_id", F.size("e.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("e.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("e.decoded", 256).alias("decoded_sha256"))
