"""Grouped aggregates: keyed totals, campaign counts, distinct users, word counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.text import whitespace_tokens
from riverbed.operators.running import running


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for inputs whose rows sharing a key are repeated deliveries."""
    return df.dropDuplicates([key])


def keep_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def distinct_users(df: DataFrame, keys: Sequence[str], user: str, event_id: str | None = None) -> DataFrame:
    """``events`` and exact distinct ``users`` per key.

    Aggregates first to (key, user), which spreads a hot key over its users and
    is combined map-side, then to the key.  With ``event_id``, rows repeating
    an id are copies of one event and are counted once inside the first
    aggregation.
    """
    one = F.count_distinct(event_id) if event_id else F.count(F.lit(1))
    per_user = df.groupBy(*keys, user).agg(one.alias("_n"))
    return per_user.groupBy(*keys).agg(F.sum("_n").cast("long").alias("events"),
                                       F.count(user).cast("long").alias("users"))


def approx_users(df: DataFrame, keys: Sequence[str], user: str, lg_k: int = 12) -> DataFrame:
    """``events`` and an HLL sketch estimate of distinct users per key.

    Memory per group is fixed by ``lg_k`` (2^lg_k registers); lg_k=12 has a
    relative standard error near 1.6%.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(user), lg_k)).cast("double").alias("users_estimate"))


def activity_counts(df: DataFrame, keys: Sequence[str], level_col: str, level_name: str = "province",
                    base_name: str = "activity", event_id: str | None = None) -> DataFrame:
    """Counts per ``keys`` (level ``base_name``) and per ``keys + level_col``.

    One shuffle counts per (keys, level value); both levels are derived from
    that small result.  Rows whose level value is null count at the base level only.
    With ``event_id``, rows repeating an id are copies of one event and count once.
    """
    one = F.count_distinct(event_id) if event_id else F.count(F.lit(1))
    per = df.groupBy(*keys, level_col).agg(one.alias("counts"))
    base = (per.groupBy(*keys).agg(F.sum("counts").cast("long").alias("counts"))
               .select(F.lit(base_name).alias("level"), *keys,
                       F.lit(None).cast("string").alias(level_col), "counts"))
    detail = (per.where(F.col(level_col).isNotNull())
                 .select(F.lit(level_name).alias("level"), *keys, level_col,
                         F.col("counts").cast("long").alias("counts")))
    return base.unionByName(detail)


def keyed_sum(df: DataFrame, keys: Sequence[str], value: Column, count_name: str | None = None,
              name: str = "total") -> DataFrame:
    aggs = [F.sum(value).alias(name)]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).cast("long").alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def money(c) -> Column:
    """Amounts as exact two-decimal numbers."""
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(20,2)")


def word_count(df: DataFrame, tokens: Column) -> DataFrame:
    return (df.select(F.explode(tokens).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).cast("long").alias("counts")))


def totals_at_least(df: DataFrame, keys: Sequence[str], minimum: int, name: str = "counts") -> DataFrame:
    """Grouped counts kept where at least ``minimum`` (a HAVING clause)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias(name)).where(F.col(name) >= minimum)


def tokens_with_position(df: DataFrame, id_col: str, tokens: Column, name: str = "token") -> DataFrame:
    return df.select(id_col, F.posexplode(tokens).alias("pos", name))


def count_changelog(occurrences: DataFrame, key: str, order: Sequence[str], key_chunk: Column,
                    global_chunk: Column) -> DataFrame:
    """Retract changelog of a running count per ``key``.

    ``occurrences`` has one row per occurrence, totally ordered by ``order``.
    The n-th occurrence of a key emits ``(false, n-1)`` when n > 1, then
    ``(true, n)``; ``seq`` numbers the emitted rows from 1 in that order.  Both
    the per-key count and the global position are chunked prefix sums.
    """
    counted = running(occurrences, [key], order, key_chunk, {"n": ("count", F.lit(1))})
    counted = counted.withColumn("_first", (F.col("n") == 1).cast("long"))
    placed = running(counted, [], order, global_chunk,
                     {"_occ": ("count", F.lit(1)), "_firsts": ("sum", F.col("_first"))}, inclusive=False)
    placed = placed.withColumn("_base", 2 * F.coalesce(F.col("_occ"), F.lit(0))
                               - F.coalesce(F.col("_firsts"), F.lit(0)))
    rows = F.when(F.col("n") > 1, F.array(
        F.struct((F.col("_base") + 1).alias("seq"), F.lit(False).alias("is_add"), (F.col("n") - 1).alias("counts")),
        F.struct((F.col("_base") + 2).alias("seq"), F.lit(True).alias("is_add"), F.col("n").alias("counts")),
    )).otherwise(F.array(
        F.struct((F.col("_base") + 1).alias("seq"), F.lit(True).alias("is_add"), F.col("n").alias("counts"))))
    out = placed.select(F.col(key).alias("word"), F.explode(rows).alias("r"))
    return out.select(F.col("r.seq").cast("long").alias("seq"), "word", F.col("r.is_add").alias("is_add"),
                      F.col("r.counts").cast("long").alias("counts"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank; a bounded take, then a rank over k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def split_whitespace(c) -> Column:
    return whitespace_tokens(c)
