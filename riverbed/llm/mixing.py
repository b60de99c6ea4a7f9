"""Mixing document sources to target weights by systematic sampling.

Every source has a share of the mix.  Its documents are laid end to end, each as long as the number
of copies expected of it, and one random offset per source places marks at every whole number along
that line; a document is emitted once per mark on its stretch.  Copies therefore never differ from
the expected number by one or more.

Documents lie in order of size, so every size is taken in proportion and a source misses its target
by no more than its largest document.  For a small source with one very long text that is much, so the
offset is the one of ``OFFSETS`` random ones that comes nearest to the target.

Expected copies are kept in units of 1 / 2**``UNIT_BITS``: their sums are exact, and a rerun gives the
same mix however rows are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.spread import chunk_count, join_groups, running_before, with_row_keys
from riverbed.session import configure, shared_dir
from riverbed.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
UNIT_BITS = 24
OFFSETS = 32


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``, the words each source gives to a mix as large as all sources together.

    ``sources`` has one row per ``source`` with its ``source_size``.  Sources in code point order,
    null last, weigh ``weights`` in turn.  A target stops at ``max_repeats`` times the source's size
    and what it leaves goes to the others by weight.  With ``level`` words per unit of weight a
    source gets ``least(cap, weight * level)``.  Taking the sources in the order in which they reach
    their caps, ``level`` is the largest value of (words left) / (weight left).
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sources.withColumns({"weight": F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")),
                                   "cap": max_repeats * F.col("source_size")})
    capped = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(capped), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(capped), F.lit(0))
    levels = weighed.withColumn("level", left / weight_left)
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything))
    return levels.select(*sources.columns, target.alias("target"))


def _marks(offset: Column) -> Column:
    """Whole numbers on a document's stretch of the line of its source, when marks are moved by ``offset``."""
    begin = F.col("start") + offset
    return F.shiftright(begin + F.col("expected"), UNIT_BITS) - F.shiftright(begin, UNIT_BITS)


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 42,
             row: str | None = None) -> DataFrame:
    """One row per document with ``copies``, the number of times the mix takes it.

    A null text has no words; a null source is a source of its own.  Columns: doc_id, row (the
    column of unique numbers that ``row`` names, or else the position in the table), size, source_size, target and copies.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"),
                        (F.col(row) if row else F.monotonically_increasing_id()).alias("row")).checkpoint()
    sources = source_targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")), weights, max_repeats).checkpoint()
    total = sized.count()
    placed = join_groups(sized, sources, "source", "documents", total).withColumns({
        "expected": F.coalesce(F.round(F.try_divide("target", "source_size") * (1 << UNIT_BITS)), F.lit(0)).cast("long"),
        "band": F.floor(F.log2(F.col("size") + 1) * 8),
        "part": F.pmod(F.xxhash64(F.coalesce("doc_id", "row")), F.lit(chunk_count(total)))})
    laid = running_before(placed, ["source"], ["band", "part"], ["size", "doc_id", "row"], F.col("expected"),
                          "start").checkpoint()

    offsets = [F.pmod(F.xxhash64("source", F.lit(seed + n)), F.lit(1 << UNIT_BITS)) for n in range(OFFSETS)]
    missed = [F.abs(F.sum(F.col("size") * _marks(offset)) - F.first("target")) for offset in offsets]
    chosen = laid.groupBy("source").agg(F.count("*").alias("members"), F.array(*missed).alias("missed")).select(
        "source", "members", (F.array_position("missed", F.array_min("missed")) - 1).cast("int").alias("nearest"))
    marked = join_groups(laid, chosen.checkpoint(), "source", "members", total)
    return marked.select("doc_id", "row", "size", "source_size", "target",
                         _marks(F.get(F.array(*offsets), F.col("nearest"))).alias("copies"))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                  **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all their columns."""
    keyed = with_row_keys(docs)
    plan = plan_mix(keyed, *[f"document.{name}" for name in (doc_id, text, source)], row="row", **options)
    chosen = keyed.join(plan.where("copies > 0").select("row", "copies"), "row")
    return chosen.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that a mix of all sources by weight takes."""
    plan = plan_mix(read_table(configure(spark), folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
