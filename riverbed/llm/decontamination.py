"""Passages of benchmark items inside documents, found by a Wu-Manber search for many strings at once.

Texts are compared by their words: runs of digits, letters and characters beyond ASCII, with A-Z
lower-cased.  A window is ten consecutive words of an item; an item of fewer words is one window.

Windows of the same number of words are searched for together.  For every block of eight bytes a table
says how far the search may move on, because no window holds that block further right within the
length that all have.  Where it may not move on, that block selects the bucket of windows which end
their common length in it, and the one whose bytes stand in the text is an occurrence.

A null text has no words, and nothing is found in it.  Items without words or without an id are never
found, and items that share an id count once.  Repeated documents are judged one by one.  Without items
every document is clean, and an empty table of documents gives an empty result.  Texts of any length are
searched whole.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.spread import stored
from riverbed.session import configure
from riverbed.tables import read_table

WINDOW = 10

# Items are searched for in blocks of about this many bytes, one pass over the documents each, which bounds the
# memory of a search whatever the number of items. An item of more words than a piece is cut into overlapping ones.
BLOCK_BYTES = 4 << 20
PIECE_WORDS = 50_000

# The texts of a batch are searched in lanes of this many bytes, all at once.
LANE_BYTES = 2048
TABLE_BITS = 20

WORD_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
TO_WORDS = bytes(b if b in WORD_BYTES else ord(" ") for b in bytes(range(256)).lower())

FOUND = "struct<n_words: long, n_hit: long, spans: array<struct<start: long, stop: long>>, items: array<string>>"

Items = tuple[tuple[str, bytes], ...]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_WORDS).split()


def framed(words: list[bytes]) -> bytes:
    """Words with one space around each, so that an occurrence always starts and ends at a word."""
    return b" %s " % b" ".join(words)


class Blocks:
    """The bytes before any position of some data, up to eight of them, read as whole numbers."""

    def __init__(self, data: bytes, size: int):
        padded = np.frombuffer(data + bytes(8), np.uint8)
        self.numbers = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        self.size, self.mask = size, np.uint64((1 << 8 * size) - 1)

    def before(self, ends: np.ndarray) -> np.ndarray:
        return self.numbers[ends - self.size] & self.mask


def slots(blocks: np.ndarray) -> np.ndarray:
    """Where each block stands in a table of shifts."""
    return (blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


class Search:
    """Finds windows of one number of words; ``windows`` gives the items that hold each."""

    def __init__(self, windows: dict[bytes, set[str]]):
        self.windows = windows
        self.length = length = min(map(len, windows))
        self.size = size = min(8, length)
        ordered = sorted(windows)
        starts = np.arange(len(ordered)) * length
        blocks = Blocks(b"".join(window[:length] for window in ordered), size)
        self.shifts = np.full(1 << TABLE_BITS, length - size + 1, np.int64)
        for end in range(size, length + 1):
            self.shifts[slots(blocks.before(starts + end))] = length - end
        buckets = defaultdict(list)
        for block, window in zip(blocks.before(starts + length).tolist(), ordered):
            buckets[block].append(window)
        self.buckets = {block: (bucket, max(map(len, bucket))) for block, bucket in buckets.items()}

    def candidates(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Positions at which a window may start, each with the block that selects its bucket."""
        blocks, spaces = Blocks(data, self.size), np.frombuffer(data, np.uint8) == ord(" ")
        ends = np.arange(self.length, len(data) + 1, LANE_BYTES)
        limits = np.minimum(ends + LANE_BYTES, len(data) + 1)
        while len(ends):
            read = blocks.before(ends)
            shifts = self.shifts[slots(read)]
            at = (shifts == 0) & spaces[ends - self.length]
            yield from zip((ends[at] - self.length).tolist(), read[at].tolist())
            ends = ends + np.maximum(shifts, 1)
            left = ends < limits
            ends, limits = ends[left], limits[left]

    def occurrences(self, data: bytes) -> Iterator[tuple[int, set[str]]]:
        """Where windows start, and the items that hold them.

        Of windows with equally many words no two can start at one place, so only the last window of the
        bucket that isn't greater than the text there can be the one.
        """
        for start, block in self.candidates(data):
            bucket, longest = self.buckets.get(block, ((), 0))
            last = bisect_right(bucket, data[start:start + longest]) - 1
            if last >= 0 and data.startswith(bucket[last], start):
                yield start, self.windows[bucket[last]]


@lru_cache(1)
def searches(items: Items) -> dict[int, Search]:
    """One search per number of words in a window, kept by each worker process."""
    windows = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = text.split()
        size = min(WINDOW, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            windows[size][framed(words[start:start + size])].add(item)
    return {size: Search(dict(found)) for size, found in windows.items()}


def search_texts(texts: Iterable[str | None], items: Items, earlier: Iterable[dict | None] = ()) -> pa.StructArray:
    """What is found in each text, together with what an ``earlier`` search for other items found there."""
    words = [words_of(text) for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    framed_texts = [framed(of_text) for of_text in words]
    data = b"\n".join(framed_texts)
    begins = np.cumsum([0, *[len(text) + 1 for text in framed_texts]])
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    firsts = np.searchsorted(spaces, begins)
    change, found = np.zeros(len(spaces) + 1, np.int64), defaultdict(set)
    for text, before in enumerate(earlier):
        if before and before["items"]:
            found[text].update(before["items"])
            for span in before["spans"]:
                change[firsts[text] + span["start"]] += 1
                change[firsts[text] + span["stop"]] -= 1
    for size, search in searches(items).items():
        occurrences = list(search.occurrences(data))
        starts = np.fromiter((start for start, _ in occurrences), np.int64, len(occurrences))
        for text, (_, held_by) in zip((np.searchsorted(begins, starts, "right") - 1).tolist(), occurrences):
            found[text].update(held_by)
        at = np.searchsorted(spaces, starts)
        np.add.at(change, at, 1)
        np.add.at(change, at + size, -1)
    hit = np.concatenate([[0], np.cumsum(change) > 0]).astype(np.int8)
    starts, stops = np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)
    texts_hit = np.searchsorted(firsts, starts, "right") - 1
    ends = np.searchsorted(texts_hit, np.arange(len(words) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(starts - firsts[texts_hit]), pa.array(stops - firsts[texts_hit])],
                                       ["start", "stop"])
    hits = np.bincount(texts_hit, stops - starts, len(words)).astype(np.int64)
    named = pa.array([sorted(found[text]) if text in found else [] for text in range(len(words))], pa.list_(pa.string()))
    return pa.StructArray.from_arrays([pa.array(counts), pa.array(hits), pa.ListArray.from_arrays(ends, spans), named],
                                      ["n_words", "n_hit", "spans", "items"])


def search_column(items: Items, *columns: str) -> Column:
    """``search_texts`` for a text column and, if there is one, the column an earlier search made."""

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, *earlier: pa.Array) -> pa.Array:
        return search_texts(texts.to_pylist(), items, *[found.to_pylist() for found in earlier])

    return search(*columns)


def item_blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Items]:
    """The words of all items, about ``BLOCK_BYTES`` at a time."""
    block, size = [], 0
    rows = benchmark.select(F.col(item_id).cast("string"), text).dropna()
    for item, whole in rows.toLocalIterator():
        words = words_of(whole)
        for start in range(0, max(len(words) - WINDOW, 0) + 1, PIECE_WORDS):
            piece = b" ".join(words[start:start + PIECE_WORDS + WINDOW - 1])
            block.append((item, piece))
            size += len(piece)
            if size >= BLOCK_BYTES:
                yield tuple(block)
                block, size = [], 0
    yield tuple(block)


def searched(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
             item_text: str = "text") -> DataFrame:
    """All rows as ``document``, each with what was ``found`` in it: words, words hit, their spans and the items."""
    blocks = item_blocks(benchmark, item_id, item_text)
    result = docs.select(F.struct("*").alias("document"), search_column(next(blocks), text).alias("found"))
    for block in blocks:
        result = stored(result).select("document", search_column(block, f"document.{text}", "found").alias("found"))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no window of any item, with all their columns."""
    return searched(docs, benchmark, text).where("found.n_hit = 0").select("document.*")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the words that also stand in benchmark items, and a digest of those items."""
    docs = read_table(configure(spark), folder, "documents").select("doc_id", "text")
    found = searched(docs, read_table(spark, folder, "benchmark")).select("document.doc_id", "found.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
