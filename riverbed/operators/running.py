"""Order-dependent computations within a key, split so hot keys stay parallel.

A key's rows are cut into *chunks*: a column that never decreases along the
order (a time bucket, an id range).  Work is done per (key, chunk), and a
small per-chunk summary carries what earlier chunks contribute.  A key that
holds a third of all rows is therefore spread over many tasks, and no window
partition ever holds more than one chunk of one key.

* ``running``       - cumulative sums, counts, minima and maxima, inclusive or
                      exclusive of the current row.
* ``with_previous`` - the previous (or next) row's columns, with no bound on
                      how far back it lies.
* ``row_index``     - a global 1-based position without a single partition.
* ``chunk_large_keys`` - chunks for large keys only, where the summaries are long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _cols(names: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


# Rows the hottest key should have per chunk: enough to amortise the per-chunk
# summary, few enough for one task's window buffer.
TARGET_ROWS_PER_CHUNK = 1_000_000

# A key with more rows than a chunk's target divided by this is large enough to be cut where summaries are long.
LARGE_KEY_SHARE = 100

# Cuts are learnt from about this many sampled rows for each chunk: 400 bytes on the driver per million rows.
SAMPLED_PER_CHUNK = 50

# Up to this many cuts are compared in compiled code; more of them are kept in an array, which is searched by halving.
COMPILED_CUTS = 512

# Cuts are kept per plan, column and target. Data that has changed since only makes chunks less even.
_CUTS: dict = {}
_CUTS_KEPT = 256


def _chunk_of(value: Column, cuts: list[float], first: int = 0) -> Column:
    """The number of ``cuts`` that a value reaches, found by halving."""
    if len(cuts) > COMPILED_CUTS:
        kept = F.split(F.lit(",".join(map(repr, cuts))), ",").cast("array<double>")
        steps = F.array(*[F.lit(1 << n) for n in reversed(range(len(cuts).bit_length()))])
        return F.reduce(steps, F.lit(0), lambda reached, step: F.when(
            F.get(kept, reached + step - 1) <= value, reached + step).otherwise(reached)).cast("long")
    if not cuts:
        return F.lit(first).cast("long")
    middle = len(cuts) // 2
    return F.when(value < cuts[middle], _chunk_of(value, cuts[:middle], first)).otherwise(
        _chunk_of(value, cuts[middle + 1:], first + middle + 1))


def _learn_cuts(values: DataFrame, rows: int, chunks: int) -> list[float]:
    """Where to cut the column ``v`` of ``rows`` values to get about equal ``chunks``."""
    share = min(1.0, SAMPLED_PER_CHUNK * chunks / rows)
    sample = (values if share == 1 else values.sample(share, 1)).where("v is not null").toPandas()["v"].sort_values()
    places = [n * len(sample) // chunks for n in range(1, chunks)] if len(sample) else []
    return sorted({float(v) for v in sample.iloc[places]})


def balanced_chunk(df: DataFrame, keys: Sequence[str], col: str, target_rows: int | None = None) -> Column:
    """A chunk column over ``col`` (a timestamp or a number), cut at quantiles of the data.

    The hottest key's chunks get about ``target_rows`` rows, however many there are; a few values far from
    all others can't change that.  With no ``keys`` the whole input counts as one key, a safe upper bound.  Small
    inputs get one chunk.  A timestamp is cut at whole seconds, and nulls have a chunk of their own before all others.
    """
    target_rows = target_rows or TARGET_ROWS_PER_CHUNK
    is_time = dict(df.dtypes)[col].startswith("timestamp")
    value = F.unix_seconds(F.col(col)) if is_time else F.col(col)
    memo = (df.semanticHash(), tuple(keys), col, target_rows)
    if memo not in _CUTS:
        if keys:
            hottest, rows = df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
        else:
            hottest = rows = df.count()
        chunks = -(-(hottest or 0) // target_rows)
        cuts = _learn_cuts(df.select(value.cast("double").alias("v")), rows, chunks) if chunks > 1 else []
        if len(_CUTS) >= _CUTS_KEPT:
            _CUTS.pop(next(iter(_CUTS)))
        _CUTS[memo] = cuts
    return F.when(value.isNotNull(), _chunk_of(value, _CUTS[memo])).otherwise(F.lit(-1).cast("long"))


def chunk_large_keys(df: DataFrame, keys: Sequence[str], chunk: Column) -> DataFrame:
    """Add ``_chunk``, which is ``chunk`` for keys of many rows and null for all others, which stay whole.

    For summaries about as long as the rows they sum up, such as texts: each chunk gets those of all earlier ones,
    so cutting small keys would only multiply what is shuffled.  Many rows are over 10,000 (``TARGET_ROWS_PER_CHUNK``
    by ``LARGE_KEY_SHARE``), so the broadcast list of large keys has at most one entry for that many rows.
    """
    large = df.groupBy(*keys).count().where(F.col("count") > TARGET_ROWS_PER_CHUNK // LARGE_KEY_SHARE)
    marked = df.join(F.broadcast(large.select(*keys, F.lit(True).alias("_large"))), list(keys), "left")
    return marked.withColumn(CHUNK, F.when(F.col("_large"), chunk)).drop("_large")


def _join_on_key_chunk(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on keys (null-safe) and chunk, keeping the left's columns."""
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_rk{i}")
    renamed = renamed.withColumnRenamed(CHUNK, "_rchunk")
    cond = [left[CHUNK] == renamed["_rchunk"]]
    for i, k in enumerate(keys):
        cond.append(left[k].eqNullSafe(renamed[f"_rk{i}"]))
    out = left.join(renamed, cond, "left")
    return out.drop("_rchunk", *[f"_rk{i}" for i in range(len(keys))])


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
            specs: dict[str, tuple[str, Column]], inclusive: bool = True,
            peers: str = "rows") -> DataFrame:
    """Add cumulative aggregates per key in ``order``.

    ``specs`` maps an output name to ``(op, expr)`` with op ``sum``, ``count``
    (non-null values), ``max`` or ``min``; structs work with max and min.
    ``inclusive`` includes the current row.  ``peers='range'`` treats rows
    with an equal (single, numeric) order value as simultaneous.
    """
    keys = list(keys)
    base = df.withColumn(CHUNK, chunk)
    ops = {}
    for name, (op, expr) in specs.items():
        if op == "count":
            base = base.withColumn(f"_v_{name}", F.when(expr.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long"))
            ops[name] = "sum"
        else:
            base = base.withColumn(f"_v_{name}", expr)
            ops[name] = op

    per_chunk = base.groupBy(*keys, CHUNK).agg(
        *[_AGG[op](F.col(f"_v_{n}")).alias(f"_c_{n}") for n, op in ops.items()])
    w_prior = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_chunk.select(*keys, CHUNK, *[
        _AGG[op](F.col(f"_c_{n}")).over(w_prior).alias(f"_p_{n}") for n, op in ops.items()])

    w_in = Window.partitionBy(*keys, CHUNK).orderBy(*_cols(order))
    end = 0 if inclusive else -1
    w_in = (w_in.rangeBetween(Window.unboundedPreceding, end) if peers == "range"
            else w_in.rowsBetween(Window.unboundedPreceding, end))
    within = base.select("*", *[
        _AGG[op](F.col(f"_v_{n}")).over(w_in).alias(f"_w_{n}") for n, op in ops.items()])

    out = _join_on_key_chunk(within, prior, keys)
    for n, op in ops.items():
        p, w = F.col(f"_p_{n}"), F.col(f"_w_{n}")
        if op == "sum":
            value = F.when(p.isNull() & w.isNull(), F.lit(None)).otherwise(
                F.coalesce(p, F.lit(0)) + F.coalesce(w, F.lit(0)))
        elif op == "max":
            value = F.greatest(p, w)
        else:
            value = F.least(p, w)
        out = out.withColumn(n, value)
    drop = [CHUNK] + [f"_{x}_{n}" for n in ops for x in ("v", "p", "w")]
    return out.drop(*drop)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                  cols: Sequence[str], name: str = "_prev", following: bool = False) -> DataFrame:
    """Add struct column ``name`` holding the previous row's ``cols`` within the key.

    With ``following`` it holds the next row instead.  Null when there is none.
    ``order`` must totally order a key's rows.
    """
    keys = list(keys)
    base = df.withColumn(CHUNK, chunk)
    payload = F.struct(*[F.col(c) for c in cols])
    order_key = F.struct(*_cols(order))
    pick = F.min_by if following else F.max_by
    edge = base.groupBy(*keys, CHUNK).agg(pick(payload, order_key).alias("_edge"))
    w_c = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc() if following else F.col(CHUNK))
    neighbour = edge.select(*keys, CHUNK, F.lag("_edge").over(w_c).alias("_nb"))

    o = _cols(order)
    w_in = Window.partitionBy(*keys, CHUNK).orderBy(*([c.desc() for c in o] if following else o))
    inner = base.withColumn("_in", F.lag(payload).over(w_in))
    out = _join_on_key_chunk(inner, neighbour, keys)
    return out.withColumn(name, F.coalesce(F.col("_in"), F.col("_nb"))).drop("_in", "_nb", CHUNK)


def row_index(df: DataFrame, order: Sequence[str], chunk: Column, name: str = "row_no") -> DataFrame:
    """1-based position in ``order`` over the whole frame.

    Rows are counted per chunk; a running sum over the few chunk counts gives
    each chunk's offset, and ``row_number`` within the chunk the rest.
    """
    base = df.withColumn(CHUNK, chunk)
    counts = base.groupBy(CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(CHUNK, F.coalesce(F.sum("_n").over(
        Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy(CHUNK).orderBy(*_cols(order))
    ranked = base.withColumn("_rn", F.row_number().over(w_in))
    out = ranked.join(offsets, CHUNK, "left")
    return out.withColumn(name, (F.col("_off") + F.col("_rn")).cast("long")).drop(CHUNK, "_off", "_rn")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str] | None = None,
                  last: bool = False) -> DataFrame:
    """One row per key: the first (or last) in ``order``, by a partially aggregated ``min_by``."""
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in cols])
    pick = F.max_by if last else F.min_by
    agg = df.groupBy(*keys).agg(pick(payload, F.struct(*_cols(order))).alias("_row"))
    return agg.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])
