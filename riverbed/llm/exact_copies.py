"""Exact duplicates, found with a filter of hashes seen more than once.

The first pass reads a hash of every text and builds a Bloom filter of the hashes that occur more
than once; what is shuffled for it is one small count per hash.  The second pass tests each row
against the filter.  A row that fails the test is certainly unique and passes straight through;
only the others are shuffled, grouped by the digest of their text and resolved exactly.

The filter is an array of 64-bit words.  A hash sets two bits of one word, so a test reads a single
row of the filter.  Its size follows the number of texts up to ``MAX_FILTER_WORDS`` (16 MB), which
bounds what is broadcast.  Beyond that more unique rows take the exact way; results don't change.

Texts are equal when they are identical after A-Z are lower-cased.  A null text counts as empty.
Of equal texts the row with the largest id stays, rows without an id coming last; of rows that
are equal in id as well, one stays.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.spread import join_groups
from riverbed.session import configure, shared_dir
from riverbed.tables import read_table

MAX_FILTER_WORDS = 1 << 21
TEXTS_PER_WORD = 4


def text_digest(text: str) -> Column:
    """Hexadecimal SHA-256 of a text with A-Z lower-cased."""
    folded = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(folded, 256)


def filter_words(texts: int) -> int:
    """Words of a filter for so many texts: a power of two, at most ``MAX_FILTER_WORDS``."""
    return min(MAX_FILTER_WORDS, 1 << max(6, (texts // TEXTS_PER_WORD).bit_length()))


def _place(digest: Column, words: int) -> tuple[Column, Column]:
    """The word of the filter that a digest belongs to, and its two bits there."""
    h = F.xxhash64(digest)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(h, shift).bitwiseAND(63).cast("int")) for shift in (40, 46)]
    return h.bitwiseAND(words - 1), bits[0].bitwiseOR(bits[1])


def repeated_filter(digests: DataFrame, digest: str, words: int) -> DataFrame:
    """Bloom filter of the digests seen more than once, as rows (``word``, ``bits``)."""
    word, mask = _place(F.col(digest), words)
    seen = digests.select(word.alias("word"), mask.alias("mask")).groupBy("word", "mask").agg(F.count("*").alias("n"))
    return seen.where("n > 1").groupBy("word").agg(F.bit_or("mask").alias("bits"))


def flag_repeated(rows: DataFrame, digest: str, repeated: DataFrame, words: int) -> DataFrame:
    """Add ``maybe_repeated``: false only where no other row has the same digest."""
    word, mask = _place(F.col(digest), words)
    placed = rows.withColumns({"_word": word, "_mask": mask})
    tested = placed.join(F.broadcast(repeated), placed["_word"] == repeated["word"], "left")
    hit = F.coalesce(F.col("bits").bitwiseAND(F.col("_mask")) == F.col("_mask"), F.lit(False))
    return tested.select(*rows.columns, hit.alias("maybe_repeated"))


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: which row of its group of equal texts stays, and the size of the group."""
    shared_dir(docs.sparkSession)
    digests = docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("text_sha256"),
                          F.monotonically_increasing_id().alias("row")).checkpoint()
    total = digests.count()
    words = filter_words(total)
    flagged = flag_repeated(digests, "text_sha256", repeated_filter(digests, "text_sha256", words), words)
    unique = flagged.where(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    repeated = flagged.where("maybe_repeated")
    groups = (repeated.groupBy("text_sha256")
              .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")).checkpoint())
    resolved = join_groups(repeated, groups, "text_sha256", "group_size", total).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
    return unique.unionByName(resolved)


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without exact copies, with all their columns."""
    words = filter_words(docs.count())
    hashed = docs.select(F.struct("*").alias("document"), text_digest(text).alias("digest"))
    flagged = flag_repeated(hashed, "digest", repeated_filter(hashed, "digest", words), words)
    unique = flagged.where(~F.col("maybe_repeated")).select("document.*")
    stays = F.max_by("document", F.struct(F.col("document")[doc_id]))
    repeated = flagged.where("maybe_repeated").groupBy("digest").agg(stays.alias("document"))
    return unique.unionByName(repeated.select("document.*"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents, and which row of each group stays."""
    return copy_groups(read_table(configure(spark), folder, "documents"))


# The same result in DuckDB SQL over the table documents.
EXACT_COPIES_SQL = """
WITH d AS (SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                           'abcdefghijklmnopqrstuvwxyz')) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
