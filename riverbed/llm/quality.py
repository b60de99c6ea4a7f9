"""Quality rules kept as a ledger of failure bits, to which policies are applied afterwards.

Every text is measured once and every rule is evaluated once.  The ledger holds the measurements and
one bit per failed rule, so a new policy, or the question what a policy would reject without one of
its rules, is answered by bit operations on the ledger and never reads a text again.

Words are runs of characters other than the space and the five ASCII controls from tab to carriage
return.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.session import configure
from riverbed.tables import read_table

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")

# Each rule's bit is its position here; new rules go to the end. A rule holds where a text fails it.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_capitals > 30 * word_chars",
}

# Policies are named by version and never changed, so that a stored decision can be repeated.
POLICIES = {
    "base-1": ("few_words", "repeated_words"),
    "clean-1": ("few_words", "repeated_words", "symbols", "word_length", "repeated_lines", "capitals"),
}
CURRENT = "clean-1"


def count_repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found more than once in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, repeated = set(), set()
    for window in windows:
        (repeated if window in seen else seen).add(window)
    count, covered = 0, 0
    for start, window in enumerate(windows):
        if window in repeated:
            count += start + 3 - max(start, covered)
            covered = start + 3
    return count


def measure(text: str | None) -> tuple[int, ...]:
    """The columns of ``MEASURES`` for one text."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    characters = len((text or "")) - (len(data) - len(data.translate(None, SPACES)))
    return (len(words), characters, len(data) - len(data.translate(None, SYMBOLS)),
            len(data) - len(data.translate(None, CAPITALS)), len(lines), len(lines) - len(set(lines)),
            count_repeated_words(words))


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measurements(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure(text) for text in batch], columns=list(MEASURES))


def rule_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def failures() -> Column:
    """The bits of all rules that a row of measurements fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, condition in enumerate(RULES.values())]
    return sum(bits[1:], bits[0])


def quality_ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, the measurements and ``failed``, the bits of the rules it fails."""
    measured = docs.select(F.col(doc_id).alias("doc_id"), measurements(text).alias("m")).select("doc_id", "m.*")
    return measured.withColumn("failed", failures())


def passes(policy: str = CURRENT, failed: str = "failed") -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col(failed).bitwiseAND(rule_mask(POLICIES[policy])) == 0


def ablations(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects."""
    failed = F.col("failed").bitwiseAND(rule_mask(POLICIES[policy]))
    counts = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).cast("long").alias("bit"))
                                for r in POLICIES[policy]])).alias("r")
    return (counts.select("failed", "n", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_by_this")))


def keep_good(docs: DataFrame, text: str = "text", policy: str = CURRENT) -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    packed = docs.select(F.struct("*").alias("document"), measurements(text).alias("m"))
    judged = packed.select("document", "m.*").withColumn("failed", failures())
    return judged.where(passes(policy)).select("document.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of all documents and the verdicts of the base policy and the current one."""
    ledger = quality_ledger(read_table(configure(spark), folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base-1")).alias("base_failed"), passes().alias("kept"), "failed")
