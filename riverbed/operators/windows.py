"""Time windows, count windows, gap sessions and late-row detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.operators.running import running, with_previous


def tumble(df: DataFrame, keys: Sequence[str], time: str, size: str, aggs: dict[str, Column]) -> DataFrame:
    """Epoch-aligned ``[start, end)`` windows per key (an empty ``keys`` is the global form)."""
    return (df.groupBy(F.window(time, size).alias("w"), *keys).agg(*[v.alias(k) for k, v in aggs.items()])
              .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *aggs))


def slide(df: DataFrame, keys: Sequence[str], time: str, size: str, step: str,
          aggs: dict[str, Column]) -> DataFrame:
    """Overlapping windows of ``size`` every ``step``; a row is in size/step windows."""
    return (df.groupBy(F.window(time, size, step).alias("w"), *keys).agg(*[v.alias(k) for k, v in aggs.items()])
              .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *aggs))


def gap_sessions(df: DataFrame, keys: Sequence[str], time: str, order: Sequence[str], gap_seconds: int,
                 chunk: Column) -> DataFrame:
    """Sessions per key closed by ``gap_seconds`` or more of silence.

    A row starts a session when it is a key's first or follows the previous
    row by at least the gap.  Each row's session start is the running maximum
    of the starts so far, computed in chunks, so a hot key never sits in one
    task.  ``session_end`` is the last time plus the gap.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(gap_seconds)))
    prev = with_previous(df, keys, order, chunk, [time], name="_prev")
    starts = prev.withColumn("_start", F.when(
        F.col("_prev").isNull() | (F.col(time) >= F.col("_prev")[time] + gap), F.col(time)))
    tagged = running(starts, keys, order, chunk, {"session_start": ("max", F.col("_start"))})
    return (tagged.groupBy(*keys, "session_start")
                  .agg((F.max(time) + gap).alias("session_end"), F.count(F.lit(1)).cast("long").alias("events")))


def count_window(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, n: int,
                 aggs: dict[str, Column]) -> DataFrame:
    """Aggregate each full run of ``n`` successive rows per key; a partial tail emits nothing.

    Rows are numbered by a chunked running count, then grouped by
    ``(row_no - 1) div n``.
    """
    numbered = running(df, keys, order, chunk, {"_rn": ("count", F.lit(1))})
    numbered = numbered.withColumn("window_no", F.floor((F.col("_rn") - 1) / n).cast("long"))
    grouped = numbered.groupBy(*keys, "window_no").agg(F.count(F.lit(1)).alias("_size"),
                                                       *[v.alias(k) for k, v in aggs.items()])
    return grouped.where(F.col("_size") == n).drop("_size")


def late_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, time: str,
              delay_seconds: float, peers: str = "rows") -> DataFrame:
    """Rows whose time is more than ``delay_seconds`` before the highest earlier time of their key.

    Adds ``max_earlier_time``; returns only the late rows.
    """
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(delay_seconds)))
    r = running(df, keys, order, chunk, {"max_earlier_time": ("max", F.col(time))}, inclusive=False, peers=peers)
    return r.where(F.col(time) < F.col("max_earlier_time") - delay)


def watermark_drops(df: DataFrame, order: Sequence[str], chunk: Column, time: str, size_seconds: int,
                    delay_seconds: float, peers: str = "rows", earlier: Column | None = None) -> DataFrame:
    """Tag rows a watermark of ``delay_seconds`` would drop from ``size_seconds`` tumbling windows.

    The watermark at a row is the highest time among earlier rows minus the
    delay (``earlier`` is the highest before the first row, if any); a row is dropped when its window has ended by then.  Adds
    ``window_start``, ``window_end`` and ``dropped``.
    """
    us = size_seconds * 1_000_000
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(delay_seconds)))
    r = running(df, [], order, chunk, {"_mx": ("max", F.col(time))}, inclusive=False, peers=peers)
    start = F.timestamp_micros(F.floor(F.unix_micros(time) / us) * us)
    r = r.withColumn("window_start", start).withColumn(
        "window_end", F.timestamp_micros(F.unix_micros("window_start") + us))
    highest = F.col("_mx") if earlier is None else F.greatest("_mx", earlier)
    dropped = F.coalesce(F.col("window_end") <= highest - delay, F.lit(False))
    return r.withColumn("dropped", dropped).drop("_mx")
