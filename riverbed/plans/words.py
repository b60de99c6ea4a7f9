"""Text jobs over ``text_shards``: word counts, the retract changelog, top words, tokens and ranges.

Lines are split either on runs of white space or on the single space
character, dropping empty tokens; tokens are compared exactly (case,
punctuation and Unicode form matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import NOT_ASCII_WORD, space_tokens, whitespace_tokens
from riverbed.operators.aggregate import count_changelog, top_k, totals_at_least, word_count
from riverbed.operators.running import balanced_chunk
from riverbed.tables import read_table

def shards(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_shards")


def word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Token frequencies, splitting lines on runs of white space."""
    return word_count(shards(spark, folder), whitespace_tokens("line"))


_WS_TOKENS = r"list_filter(regexp_split_to_array(line, '[ \t\n\r\f\x0B]+'), lambda x: x <> '')"
_SPACE_TOKENS = "list_filter(string_split(line, ' '), lambda x: x <> '')"

WORD_COUNT_BATCH_SQL = f"""
SELECT word, count(*) AS counts FROM (SELECT unnest({_WS_TOKENS}) AS word FROM text_shards) GROUP BY word
"""


def word_count_having(spark: SparkSession, folder: str, minimum: int = 2) -> DataFrame:
    """Words (split on the single space) occurring at least ``minimum`` times, in fluent form."""
    words = shards(spark, folder).select(F.explode(space_tokens("line")).alias("word"))
    return totals_at_least(words, ["word"], minimum)


def word_count_having_sql(spark: SparkSession, folder: str, minimum: int = 2) -> DataFrame:
    """The same result as ``word_count_having``, stated in Spark SQL with HAVING."""
    return spark.sql("""
        SELECT word, count(*) AS counts
        FROM (SELECT explode(filter(split(line, ' '), w -> w <> '')) AS word FROM {lines})
        GROUP BY word HAVING count(*) >= {minimum}
    """, lines=shards(spark, folder), minimum=minimum)


WORD_COUNT_HAVING_SQL = f"""
SELECT word, count(*) AS counts FROM (SELECT unnest({_SPACE_TOKENS}) AS word FROM text_shards)
GROUP BY word HAVING count(*) >= 2
"""


def word_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Retract changelog of a running word count in line order, then position."""
    occ = shards(spark, folder).select("line_id", F.posexplode(space_tokens("line")).alias("pos", "word"))
    chunk = balanced_chunk(shards(spark, folder).select("line_id"), [], "line_id")
    return count_changelog(occ, "word", ["line_id", "pos"], chunk, chunk)


WORD_COUNT_CHANGELOG_SQL = f"""
WITH o AS (SELECT line_id, unnest({_SPACE_TOKENS}) AS word,
                  unnest(range(len({_SPACE_TOKENS}))) AS pos FROM text_shards),
n AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS n,
             row_number() OVER (ORDER BY line_id, pos) AS g FROM o),
b AS (SELECT *, sum(CASE WHEN n > 1 THEN 2 ELSE 1 END) OVER (ORDER BY g ROWS UNBOUNDED PRECEDING) AS last_seq FROM n)
SELECT last_seq - 1 AS seq, word, false AS is_add, n - 1 AS counts FROM b WHERE n > 1
UNION ALL
SELECT last_seq AS seq, word, true AS is_add, n AS counts FROM b
"""


def word_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, count descending then word by code point."""
    counts = word_count(shards(spark, folder), whitespace_tokens("line"))
    ranked = top_k(counts, [F.col("counts").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "counts")


WORD_TOP_K_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY counts DESC, word COLLATE "binary") AS INTEGER) AS rank, word, counts FROM (
  SELECT word, count(*) AS counts FROM (SELECT unnest({_WS_TOKENS}) AS word FROM text_shards) GROUP BY word)
ORDER BY counts DESC, word LIMIT 10
"""


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per white-space token of each line, with its 0-based position."""
    return shards(spark, folder).select("line_id", F.posexplode(whitespace_tokens("line")).alias("pos", "token"))


LINE_TOKENS_SQL = f"""
SELECT line_id, CAST(unnest(range(len({_WS_TOKENS}))) AS INTEGER) AS pos, unnest({_WS_TOKENS}) AS token
FROM text_shards
"""


def line_split_table_function(spark: SparkSession, folder: str) -> DataFrame:
    """Lines joined laterally to a table function that splits them into ASCII words, in SQL.

    ``LATERAL VIEW posexplode`` is Spark's built-in table-generating
    function; it runs inside the JVM and keeps whole-stage code generation.
    """
    return spark.sql(f"""
        SELECT t.line_id, w.pos, w.word, char_length(w.word) AS word_length
        FROM {{lines}} t
        LATERAL VIEW posexplode(filter(split(t.line, '{NOT_ASCII_WORD}'), x -> x <> '')) w AS pos, word
    """, lines=shards(spark, folder))


_ASCII_WORDS = r"list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'), lambda x: x <> '')"

LINE_SPLIT_TABLE_FUNCTION_SQL = f"""
SELECT line_id, CAST(unnest(range(len({_ASCII_WORDS}))) AS INTEGER) AS pos, unnest({_ASCII_WORDS}) AS word,
       CAST(length(unnest({_ASCII_WORDS})) AS INTEGER) AS word_length
FROM text_shards
"""


def sequence_range(spark: SparkSession, folder: str) -> DataFrame:
    """The longs 1 to the row count of ``text_shards``, both ends included, as a parallel range."""
    hi = shards(spark, folder).count()
    return spark.range(1, hi + 1).select(F.col("id").alias("n"))


SEQUENCE_RANGE_SQL = "SELECT range AS n FROM range(1, (SELECT count(*) FROM text_shards) + 1)"
