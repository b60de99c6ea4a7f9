"""Lookups and joins: dimension lookup, changing dictionaries, IP ranges, window joins.

No join here forces a broadcast.  Dimensions are reduced to one row per key
first, so facts are never multiplied, and Spark's size-checked broadcast
(``autoBroadcastJoinThreshold``, re-checked at run time by adaptive
execution) decides whether a side is small enough; beyond it the join is a
shuffle join on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.ipv4 import ip_to_long
from riverbed.operators.running import first_per_key, with_previous


def lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, cols: Sequence[str],
           dim_order: Sequence) -> DataFrame:
    """Left equi-lookup; among dimension rows sharing a key the last in ``dim_order`` wins."""
    latest = first_per_key(dim, [dim_key], dim_order, cols, last=True)
    joined = facts.join(latest, facts[fact_key] == latest[dim_key], "left")
    return joined.drop(latest[dim_key])


def changelog_intervals(changes: DataFrame, key: str, time: str, seq: Sequence[str], op: str,
                        value: str, delete_op: str = "DELETE", chunk_seconds: int = 86400) -> DataFrame:
    """Turn ordered set/delete changes into validity intervals per key.

    Changes at one instant collapse to the last by ``seq``; the state it sets
    holds from that instant until the key's next change.  A delete leaves a
    null value.
    """
    last = first_per_key(changes.where(F.col(key).isNotNull()), [key, time], [*seq], [op, value], last=True)
    nxt = with_previous(last, [key], [time], F.floor(F.unix_micros(F.col(time)) / (chunk_seconds * 1_000_000)),
                        [time], name="_next", following=True)
    return nxt.select(
        F.col(key).alias("_ik"),
        F.col(time).alias("_from"),
        F.col("_next")[time].alias("_to"),
        F.when(F.col(op) == delete_op, F.lit(None).cast("string")).otherwise(F.col(value)).alias("_value"))


def asof_lookup(facts: DataFrame, fact_key: str, fact_time: str, intervals: DataFrame, name: str,
                bucket_seconds: int = 86400, horizon_end: Column | None = None) -> DataFrame:
    """Each fact gets the value valid at its time (``_from <= t < _to``), null otherwise.

    Intervals are copied into every time bucket they touch (bounded by the
    number of changes plus keys times buckets), so the join is an equi-join on
    (key, bucket) plus a range filter: a hot key is spread over its buckets
    and each fact meets only the few intervals of its own bucket.  Open
    intervals end at ``horizon_end`` (the facts' latest time).
    """
    us = bucket_seconds * 1_000_000
    if horizon_end is None:
        horizon_end = F.lit(facts.agg(F.max(fact_time)).first()[0])
    iv = intervals.withColumn("_b", F.explode(F.sequence(
        F.floor(F.unix_micros("_from") / us).cast("long"),
        F.floor(F.unix_micros(F.coalesce(F.col("_to"), F.greatest(horizon_end, F.col("_from")))) / us).cast("long"))))
    f = facts.withColumn("_fb", F.floor(F.unix_micros(F.col(fact_time)) / us).cast("long"))
    cond = ((f[fact_key] == iv["_ik"]) & (f["_fb"] == iv["_b"]) & (iv["_from"] <= f[fact_time])
            & (iv["_to"].isNull() | (f[fact_time] < iv["_to"])))
    out = f.join(iv, cond, "left")
    return out.withColumn(name, F.col("_value")).drop("_ik", "_from", "_to", "_value", "_b", "_fb")


def ip_ranges(blocks: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Disjoint inclusive ranges copied into each ``2^bucket_bits`` bucket they cover.

    Because the ranges are disjoint, the copies number at most the ranges plus
    ``2^(32 - bucket_bits)``, a fixed bound whatever the input size.
    """
    return (blocks.where(F.col("lo").isNotNull() & F.col("hi").isNotNull())
                  .withColumn("_b", F.explode(F.sequence(F.shiftright("lo", bucket_bits),
                                                         F.shiftright("hi", bucket_bits)))))


def locate_ip(facts: DataFrame, ip_col: str, ranges: DataFrame, cols: Sequence[str] = ("province", "city"),
              bucket_bits: int = 16) -> DataFrame:
    """Add ``ip_num`` and the columns of the range holding it (null when invalid or unlocated)."""
    f = facts.withColumn("ip_num", ip_to_long(ip_col)).withColumn("_fb", F.shiftright("ip_num", bucket_bits))
    r = ranges.select(F.col("_b"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
                      *[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = (f["_fb"] == r["_b"]) & (f["ip_num"] >= r["_lo"]) & (f["ip_num"] <= r["_hi"])
    out = f.join(r, cond, "left")
    for c in cols:
        out = out.withColumn(c, F.col(f"_r_{c}"))
    return out.drop("_b", "_lo", "_hi", "_fb", *[f"_r_{c}" for c in cols])


def window_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_time: str,
                right_time: str, size_seconds: int) -> DataFrame:
    """Left outer join of rows with equal key in the same epoch-aligned tumbling window.

    Emits every matching pair; rows either side of a window edge never match.
    """
    us = size_seconds * 1_000_000
    lw = left.withColumn("_lw", F.floor(F.unix_micros(left_time) / us))
    rw = right.withColumn("_rw", F.floor(F.unix_micros(right_time) / us))
    cond = (lw[left_key] == rw[right_key]) & (lw["_lw"] == rw["_rw"])
    return lw.join(rw, cond, "left").drop("_lw", "_rw")
