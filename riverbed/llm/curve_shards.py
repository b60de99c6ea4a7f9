"""Shards cut from a Hilbert curve through the documents' metadata.

Each metadata dimension is quantised into levels that hold about equally many rows, and a row's
levels give its place on a Hilbert curve.  Neighbours on the curve are neighbours in every
dimension, so a shard cut as one run of the curve spans a small range of each, and a reader that
filters on any of them can skip most files by their minima and maxima.

Shards hold equal numbers of rows, to within one.  A null has a level of its own, below all others.
Rows with the same place on the curve follow in order of id.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.spread import running_before
from riverbed.session import configure, shared_dir
from riverbed.tables import read_table

DIMENSIONS = ("source", "lang", "doc_id")
LEVEL_BITS = 7
SHARDS = 24


def hilbert_index(levels: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with ``bits`` bits per dimension, one row per dimension.

    The curve is followed from the coarsest bit to the finest: each bit that is set in a dimension
    reflects the first dimension below it, each that is not set swaps with the first dimension.  What
    remains is the place in Gray code, its bits dealt out over the dimensions.
    """
    x = levels.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for row in x:
            high = (row >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(high, low, swap)
            row ^= swap
    for one, other in zip(x[1:], x):
        one ^= other
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            place = place << 1 | (row >> bit) & 1
    return place


def level_starts(docs: DataFrame, column: str, levels: int) -> list:
    """The least value of each level of a column, at most ``levels`` of them.

    Numbers are cut at approximate quantiles.  Other values are counted first, so that a frequent one
    takes several levels' worth of rows and the others still share the rest evenly.
    """
    known = docs.where(F.col(column).isNotNull())
    if dict(docs.dtypes)[column] in ("tinyint", "smallint", "int", "bigint", "float", "double"):
        return sorted(set(known.approxQuantile(column, [n / levels for n in range(levels)], 0.1 / levels)))
    before = Window.orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    counts = known.groupBy(column).count()
    placed = counts.select(column, (F.coalesce(F.sum("count").over(before), F.lit(0)) * levels
                                    / F.sum("count").over(Window.partitionBy())).cast("int").alias("level"))
    return sorted(row["start"] for row in placed.groupBy("level").agg(F.min(column).alias("start")).collect())


def curve_place(docs: DataFrame, dimensions: Sequence[str] = DIMENSIONS, bits: int = LEVEL_BITS) -> Column:
    """A row's place on the curve through ``dimensions``, a number of ``bits`` bits for each of them."""
    starts = [level_starts(docs, name, (1 << bits) - 1) for name in dimensions]

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        levels = [[0 if pd.isna(v) else bisect_right(cuts, v) for v in column] for cuts, column in zip(starts, columns)]
        return pd.Series(hilbert_index(np.array(levels).reshape(len(columns), -1), bits))

    return place(*dimensions)


def assign_shards(rows: DataFrame, place: str, doc_id: str, shards: int, place_bits: int) -> DataFrame:
    """Add ``shard`` and ``slot``, a row's position in its shard, to a materialised table of rows."""
    total = rows.count()
    coarse = max(0, place_bits - total.bit_length() // 2 - 2)
    ordered = running_before(rows.withColumn("_run", F.shiftright(place, coarse)), [], ["_run"],
                             [place, doc_id, "row"], F.lit(1), "position").drop("_run")
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (ordered.withColumn("shard", shard).withColumn("slot", F.col("position") - first)
            .withColumn("shard", F.col("shard").cast("int")).drop("position"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, dimensions: Sequence[str] = DIMENSIONS,
                    doc_id: str = "doc_id", text: str = "text", bits: int = LEVEL_BITS) -> DataFrame:
    """One row per document: doc_id, size (bytes of its text and id), text_crc32, place, row, shard and slot."""
    shared_dir(docs.sparkSession)
    known = F.coalesce(F.col(text), F.lit(""))
    measured = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(known) + 8).cast("long").alias("size"),
        F.crc32(known.cast("binary")).alias("text_crc32"), curve_place(docs, dimensions, bits).alias("place"),
        F.monotonically_increasing_id().alias("row")).checkpoint()
    return assign_shards(measured, "place", "doc_id", shards, bits * len(dimensions))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, dimensions: Sequence[str] = DIMENSIONS,
                 doc_id: str = "doc_id", text: str = "text") -> None:
    """Write all documents to ``path``, one folder ``shard=N`` per shard, in the order of the curve.

    Rows that share an id go where the first of them goes.
    """
    placed = (shard_documents(docs, shards, dimensions, doc_id, text).groupBy(F.col("doc_id").alias("shard_id"))
              .agg(F.min(F.struct("shard", "slot")).alias("at")))
    packed = docs.select(F.col(doc_id).alias("id"), F.struct("*").alias("document"))
    found = packed.join(placed, packed["id"].eqNullSafe(placed["shard_id"]))
    (found.select("document.*", F.col("at.shard").alias("shard"), F.col("at.slot").alias("_slot"))
     .repartitionByRange(shards, "shard", "_slot").sortWithinPartitions("shard", "_slot").drop("_slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and position of every document, in shards of equal row counts."""
    placed = shard_documents(read_table(configure(spark), folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
