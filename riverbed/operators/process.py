"""User code over keyed, ordered rows, and user-defined accumulators.

``process_by_key`` runs a pandas function over each (key, segment) of rows
in order.  A *segment* is a stretch of a key's rows after which the user's
state is known to start empty again (a fall that clears an armed timer, a
silence that closes a burst).  Cutting keys into segments is what keeps a
hot key from landing whole in one Python call.

``aggregate_with`` folds rows into an accumulator per key inside each input
partition (map side), then merges at most one partial per (key, partition)
after the shuffle; a hot key therefore costs one small row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbed.operators.running import running


def segments(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, ends_segment: Column,
             name: str = "segment") -> DataFrame:
    """Number each key's segments: a row where ``ends_segment`` holds is the last of its segment."""
    flagged = df.withColumn("_ends", F.coalesce(ends_segment, F.lit(False)).cast("long"))
    out = running(flagged, keys, order, chunk, {name: ("sum", F.col("_ends"))}, inclusive=False)
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long")).drop("_ends")


def process_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], segment: str,
                   fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str,
                   pack: int = 1024) -> DataFrame:
    """Run ``fn`` over a key's rows in order, a pack of consecutive segments per call.

    ``fn`` receives the rows of up to ``pack`` consecutive segments of one
    key, sorted by (``segment``, ``order``), and must start from empty state
    whenever the ``segment`` value changes.  Packing keeps the number of
    Python calls small however short the segments are.
    """
    order = list(order)

    def call(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop(columns="_pack").sort_values([segment, *order], kind="mergesort").reset_index(drop=True)
        out = fn(pdf)
        return out if len(out) else outs_empty(schema)

    packed = df.withColumn("_pack", F.floor(F.col(segment) / pack))
    return packed.groupBy(*keys, "_pack").applyInPandas(call, schema)


def outs_empty(schema: StructType | str) -> pd.DataFrame:
    names = schema.fieldNames() if isinstance(schema, StructType) else [
        f.strip().split(" ")[0] for f in schema.split(",")]
    return pd.DataFrame({n: pd.Series([], dtype=object) for n in names})


def aggregate_with(df: DataFrame, keys: Sequence[str], create: Callable[[], tuple],
                   add: Callable[[tuple, pd.DataFrame], tuple], merge: Callable[[tuple, tuple], tuple],
                   result: Callable[[tuple], tuple], acc_schema: str, out_schema: str) -> DataFrame:
    """Aggregate with a user accumulator: ``create``, ``add`` (a batch of a key's rows), ``merge``, ``result``.

    ``acc_schema`` names the accumulator fields (DDL), ``out_schema`` the
    result fields.  Results do not depend on how rows are split or merged as
    long as ``add`` and ``merge`` agree.
    """
    keys = list(keys)
    acc_fields = [f.strip().split(" ")[0] for f in acc_schema.split(",")]
    key_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keys)
    partial_schema = f"{key_ddl}, {acc_schema}"

    def partials(batches):
        accs: dict = {}
        for pdf in batches:
            for key, group in pdf.groupby(keys, dropna=False, sort=False):
                k = key if isinstance(key, tuple) else (key,)
                accs[k] = add(accs.get(k, create()), group)
        if accs:
            rows = [list(k) + list(a) for k, a in accs.items()]
            yield pd.DataFrame(rows, columns=keys + acc_fields)

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = create()
        for row in pdf[acc_fields].itertuples(index=False):
            acc = merge(acc, tuple(row))
        return pd.DataFrame([list(pdf[keys].iloc[0]) + list(result(acc))])

    out_fields = [f.strip().split(" ")[0] for f in out_schema.split(",")]
    part = df.mapInPandas(partials, partial_schema)
    merged = part.groupBy(*keys).applyInPandas(
        lambda pdf: finish(pdf).set_axis(keys + out_fields, axis=1), f"{key_ddl}, {out_schema}")
    return merged
