"""Event-time columns from epoch seconds, epoch milliseconds or text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def timestamp_from(c, encoding: str, fmt: str | None = None) -> Column:
    """Read a time column given as epoch seconds, epoch millis or formatted text (UTC)."""
    col = F.col(c) if isinstance(c, str) else c
    if encoding == "epoch_s":
        return F.timestamp_seconds(col)
    if encoding == "epoch_ms":
        return F.timestamp_millis(col)
    if encoding == "text":
        return F.try_to_timestamp(col, F.lit(fmt or "yyyy-MM-dd HH:mm:ss"))
    raise ValueError(f"unknown time encoding {encoding}")


def with_event_time(df: DataFrame, col: str, encoding: str, fmt: str | None = None,
                    shift_hours: float = 0.0, zone: str | None = None) -> DataFrame:
    """Add ``event_time``, ``epoch_ms`` and the UTC ``day``.

    ``zone`` reads local text times of that zone; ``shift_hours`` then moves the
    instant, as jobs that add a fixed offset to local times do.
    """
    ts = timestamp_from(col, encoding, fmt)
    if zone:
        ts = F.to_utc_timestamp(ts, zone)
    if shift_hours:
        ts = ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(shift_hours * 3600.0))
    return (df.withColumn("event_time", ts)
              .withColumn("epoch_ms", F.unix_micros("event_time") / 1000)
              .withColumn("epoch_ms", F.col("epoch_ms").cast("long"))
              .withColumn("day", F.to_date("event_time")))
