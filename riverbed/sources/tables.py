"""Dimension tables read once in parallel key ranges, from files or over JDBC.

Instead of one query per record, a dimension is scanned once: the key's
range is cut into ``n`` slices and each slice is its own filtered scan, so
the filter reaches the source (Parquet row-group statistics or the
database's WHERE clause) and the slices are read in parallel.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_slices(lo: int, hi: int, n: int) -> list[tuple[int | None, int | None]]:
    """``n`` half-open slices covering [lo, hi]; the first and last are open-ended."""
    n = max(1, n)
    width = max(1, -(-(hi - lo + 1) // n))
    bounds = [lo + i * width for i in range(1, n)]
    edges = [None, *[b for b in bounds if b <= hi], None]
    return list(zip(edges[:-1], edges[1:]))


def scan_by_key_ranges(scan: Callable[[], DataFrame], key: str, n: int) -> DataFrame:
    """Union of ``n`` scans, each filtered to one slice of ``key``; rows with a null key in the first."""
    bounds = scan().agg(F.min(key), F.max(key)).first()
    if bounds[0] is None:
        return scan()
    parts = []
    for i, (a, b) in enumerate(key_slices(int(bounds[0]), int(bounds[1]), n)):
        cond = F.lit(True)
        if a is not None:
            cond = cond & (F.col(key) >= a)
        if b is not None:
            cond = cond & (F.col(key) < b)
        if i == 0:
            cond = cond | F.col(key).isNull()
        parts.append(scan().where(cond))
    return reduce(DataFrame.unionByName, parts)


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int, n: int,
              properties: dict | None = None) -> DataFrame:
    """A database table read in ``n`` parallel key ranges by Spark's JDBC source."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper, numPartitions=n,
                           properties=properties or {})


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000, properties: dict | None = None) -> None:
    """Rows appended to a database table with batched inserts (at least once on retry)."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties or {})
