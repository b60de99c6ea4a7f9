"""Near duplicates by SimHash fingerprints, linked where they differ in few bits.

Two fingerprints that differ in up to twice as many bits as a radius have a point between them that
is within the radius of both.  So every fingerprint emits all its variants within half the allowed
distance, and those that meet on a variant are linked to the least of them.

Over all 64 bits that is exact but dear: 2081 variants for a distance of 4.  It is therefore done in two
steps.  Of two linked fingerprints, one third of the bits holds at least a third of the differences,
so on the other two thirds half of the rest is enough: 131 variants.  Fingerprints that meet there
are compared with the least one in full, and links are gathered into components.  Only fingerprints
that still meet one of another component then emit their variants over all bits.  Any link between
components is found there, so none is lost, and no step compares all pairs of a group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riverbed.llm.components import components
from riverbed.llm.spread import join_groups, with_row_keys
from riverbed.session import configure, shared_dir
from riverbed.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BITS = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's shingles: each bit that is set in over half of their hashes.

    A text with fewer words is one shingle; one without words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxh64_intdigest(run, SEED) for run in map(b" ".join, runs)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start:start + HASHES_AT_ONCE].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column as signed 64-bit numbers."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(value.as_py(), shingle_words) for value in texts], pa.int64())

    return compute(text)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _flips(bits: list[int], radius: int) -> list[int]:
    """Every set of up to ``radius`` of the bits."""
    return [_signed(sum(1 << b for b in chosen)) for n in range(radius + 1) for chosen in combinations(bits, n)]


def _around(print: Column, radius: int, left_out: list[int]) -> Column:
    """The variants of a fingerprint within ``radius``, with the bits to leave out set to 0."""
    bits = [b for b in range(BITS) if b not in left_out]
    kept = print.bitwiseAND(_signed(sum(1 << b for b in bits)))
    flips = F.array(*map(F.lit, _flips(bits, radius))).cast("array<bigint>")
    return F.transform(flips, lambda flip: kept.bitwiseXOR(flip))


def _variants(prints: DataFrame, radius: int, left_out: list[list[int]]) -> DataFrame:
    """``prints`` with every variant of each within ``radius``, once per list of bits to leave out."""
    return prints.select("*", F.explode(F.concat(*[_around(F.col("print"), radius, out) for out in left_out])).alias("variant"))


def _meetings(variants: DataFrame) -> DataFrame:
    """Fingerprints (``print``) that meet a lesser one on a variant, with the least there (``hub``)."""
    hub = F.min("print").over(Window.partitionBy("variant"))
    return variants.withColumn("hub", hub).where("print > hub")


def _near(meetings: DataFrame, max_bits: int) -> DataFrame:
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("hub"))) <= max_bits
    return meetings.where(near).select(F.col("print").alias("node"), F.col("hub").alias("other"))


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Components of distinct fingerprints (column ``print``) linked at ``max_bits`` or fewer differing bits.

    Returns ``node`` and ``root``, the least fingerprint of its component, for all that aren't roots.
    """
    thirds = [list(range(BITS * n // 3, BITS * (n + 1) // 3)) for n in range(3)]
    differing = max_bits - -(-max_bits // 3)
    met = _meetings(_variants(prints, -(-differing // 2), thirds)).checkpoint()
    links = _near(met, max_bits)
    roots = components(links)

    root_of = {end: roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("print", "hub")}
    rooted = met.join(root_of["print"], "print", "left").join(root_of["hub"], "hub", "left")
    apart = rooted.where(F.coalesce("print_root", "print") != F.coalesce("hub_root", "hub")).select("variant").distinct()
    unsettled = (met.join(apart, "variant", "left_semi")
                 .select(F.explode(F.array("print", "hub")).alias("print")).distinct())
    across = _near(_meetings(_variants(unsettled, -(-max_bits // 2), [[]])), max_bits)
    return components(links.unionByName(across))


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, row: str | None = None) -> DataFrame:
    """One row per document: doc_id, row, its fingerprint, the least doc_id of its component, and ``stays``.

    ``row`` names a column of unique numbers; without one, rows are numbered here.

    ``stays`` is true for one row of each component: the first of those with that least id, or any row
    if none has an id.  A null text counts as empty.
    """
    shared_dir(docs.sparkSession)
    printed = docs.select(F.col(doc_id).alias("doc_id"), fingerprints(text, shingle_words).alias("print"),
                          (F.col(row) if row else F.monotonically_increasing_id()).alias("row")).checkpoint()
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    prints = printed.groupBy("print").agg(F.min(first).alias("first"), F.count("*").alias("copies")).checkpoint()
    roots = link_fingerprints(prints.select("print"), max_bits)
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("first").alias("kept"), F.count("*").alias("members")).checkpoint()
    groups = join_groups(rooted, least, "root", "members", prints.count()).select("print", "copies", "kept").checkpoint()
    return join_groups(printed, groups, "print", "copies", printed.count()).select(
        "doc_id", "row", "print", F.col("kept.doc_id").alias("component_id"), (F.col("row") == F.col("kept.row")).alias("stays"))


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each component, with all its columns, also where ids are null or repeated."""
    keyed = with_row_keys(docs)
    stay = near_copy_groups(keyed, f"document.{doc_id}", f"document.{text}", row="row", **options).where("stays")
    return keyed.join(stay.select("row"), "row", "left_semi").select("document.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups of near copies they form."""
    groups = near_copy_groups(read_table(configure(spark), folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
