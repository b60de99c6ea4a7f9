"""Joins and running sums that stay parallel when one group holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.session import work_path

# Groups that are joined by broadcast: those with more than one in this many of all rows.
HOT_GROUPS = 1000


def stored(rows: DataFrame) -> DataFrame:
    """The rows written as a table in the shared folder and read back.

    Unlike a checkpoint, which keeps the size estimated for its plan, a table has its true size.  In a loop of
    joins those estimates would multiply in every round, until computing them takes all memory.
    """
    path = work_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def with_row_keys(rows: DataFrame) -> DataFrame:
    """All rows as ``document``, each with a number of its own (``row``), written once so that it never changes."""
    return stored(rows.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")))


def _null_safe(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    return reduce(Column.__and__, [left[a].eqNullSafe(right[b]) for a, b in pairs])


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to ``groups`` (one row per ``key``, null included), hot groups apart.

    A group is hot when its ``size`` exceeds ``total / HOT_GROUPS`` rows.  No more than
    ``HOT_GROUPS`` groups can be that large, so their rows are broadcast and their members never
    meet in one task; all other groups are joined by a shuffle.  ``groups`` is read twice and
    should be a materialised table.
    """
    limit = total // HOT_GROUPS
    named = groups.withColumnRenamed(key, "_group_key")
    found = [c for c in named.columns if c != "_group_key"]
    hot = named.where(F.col(size) > limit).withColumn("_hot", F.lit(True))
    rest = named.where(F.col(size) <= limit)
    tried = rows.join(F.broadcast(hot), _null_safe(rows, hot, [(key, "_group_key")]), "left")
    of_hot = tried.where(F.col("_hot")).select(*rows.columns, *found)
    others = tried.where(F.col("_hot").isNull()).select(*rows.columns)
    of_rest = others.join(rest, _null_safe(others, rest, [(key, "_group_key")])).select(*rows.columns, *found)
    return of_hot.unionByName(of_rest)


def running_before(rows: DataFrame, groups: Sequence[str], chunk: Sequence[str], order: Sequence[str],
                   value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come before this one.

    Rows are ordered by ``chunk`` and then by ``order``.  Each chunk of a group is summed on its
    own, and one row per chunk carries the sums of the chunks before it, so neither a task of the
    first step nor one of the second sees all rows of a group.  ``value`` must be a whole number,
    for which the way rows are split can't change a sum.
    """
    keys = [*groups, *chunk]
    valued = rows.withColumn("_value", value.cast("long"))
    before = Window.partitionBy(*groups).orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (valued.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
               .select(*[F.col(k).alias(f"_key_{k}") for k in keys],
                       F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = valued.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return (summed.join(offsets, _null_safe(summed, offsets, [(k, f"_key_{k}") for k in keys]))
            .select(*rows.columns, (F.col("_offset") + F.col("_within")).alias(name)))


def chunk_count(rows: int) -> int:
    """Chunks for ``rows`` rows: about their square root, so that chunks and their sizes grow alike."""
    return max(1, int(rows ** 0.5) // 8)
