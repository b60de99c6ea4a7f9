"""Continuous counts written to keyed stores, restartable from a checkpoint.

A streaming aggregation keeps its totals in Spark's state store; each
micro-batch emits the totals it changed (``update`` mode) and
``foreachBatch`` overwrites them by key in the target store, under the
batch's own id.  A batch replayed after a failure rewrites the same rows,
and the checkpoint records which batches are done, so a stop and restart
loses nothing and counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import space_tokens
from riverbed.session import configure, work_path
from riverbed.sinks.documents import read_documents, write_documents
from riverbed.sinks.keyed import HashStore, KeyedTable
from riverbed.tables import stream_table

WORD_HASH = "Word_Count"
COUNT_HASH = "ACT_COUNT"


def run_to_end(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
               mode: str = "update", max_files: int | None = None) -> None:
    """Run ``stream`` over all data available now, then stop; a rerun resumes from ``checkpoint``."""
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch).trigger(availableNow=True))
    query = writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def word_totals(lines: DataFrame, line: str = "line") -> DataFrame:
    """Running totals per word, splitting on the single space and dropping empty tokens."""
    words = lines.select(F.explode(space_tokens(line)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).cast("long").alias("counts"))


def word_count_to_store(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Text lines streamed into continuously updated word totals, kept as fields of the ``Word_Count`` hash."""
    configure(spark)
    base = base or work_path(spark, "word-store")
    store = HashStore(f"{base}/store")

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, WORD_HASH, "word", "counts", batch_id=batch_id)

    run_to_end(word_totals(stream_table(spark, folder, "text_shards")), write, f"{base}/checkpoint")
    return store.read(spark, WORD_HASH).select(F.col("field").alias("word"), F.col("value").cast("long").alias("counts"))


def word_count_to_table(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Word totals upserted into a table keyed by word, exactly once across restarts."""
    configure(spark)
    base = base or work_path(spark, "word-table")
    table = KeyedTable(f"{base}/table", ["word"])

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    run_to_end(word_totals(stream_table(spark, folder, "text_shards")), write, f"{base}/checkpoint")
    return table.read(spark).select("word", "counts")


def word_count_to_index(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Word totals kept in a document index, one document per word with the word as its id."""
    configure(spark)
    base = base or work_path(spark, "word-index")
    index = f"{base}/index"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_documents(batch, "word", path=index, version=batch_id)

    run_to_end(word_totals(stream_table(spark, folder, "text_shards")), write, f"{base}/checkpoint")
    return read_documents(spark, index, "word string, counts long")


def word_count_windowed_arrival(spark: SparkSession, folder: str, size: str = "10 seconds",
                                base: str | None = None) -> DataFrame:
    """Word counts per tumbling window of arrival (processing) time over lines read as a stream.

    Each micro-batch's rows are stamped with the batch time, so every window
    is counted separately; results depend on when the data arrived.
    """
    configure(spark)
    base = base or work_path(spark, "word-arrival")
    table = KeyedTable(f"{base}/table", ["window_start", "word"])
    lines = stream_table(spark, folder, "text_shards").withColumn("arrival", F.current_timestamp())
    words = lines.select("arrival", F.explode(space_tokens("line")).alias("word"))
    counts = (words.groupBy(F.window("arrival", size).alias("w"), "word")
                   .agg(F.count(F.lit(1)).cast("long").alias("counts"))
                   .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "word", "counts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    run_to_end(counts, write, f"{base}/checkpoint")
    return table.read(spark).select("window_start", "window_end", "word", "counts")


def activity_counts_to_store(spark: SparkSession, folder: str, base: str, max_files: int | None = None) -> None:
    """Campaign counts of both levels streamed into the ``ACT_COUNT`` hash as totals.

    Files may bring events in any order and copies of an event at any time,
    so the ids seen are kept for good: the state grows with their number,
    which is the price of exact totals.  One query per level, as the two
    levels group differently.
    """
    from riverbed.functions.text import clean_name
    configure(spark)
    store = HashStore(f"{base}/store")
    ev = (stream_table(spark, folder, "activity_events", max_files=max_files)
          .dropDuplicates(["event_id"])
          .where(F.col("aid").isNotNull() & F.col("event_type").isNotNull())
          .withColumn("province", clean_name("province")))
    levels = {
        "activity": ev.groupBy("aid", "event_type").agg(F.count(F.lit(1)).alias("counts")),
        "province": ev.where(F.col("province").isNotNull()).groupBy("aid", "event_type", "province")
                      .agg(F.count(F.lit(1)).alias("counts")),
    }
    for level, counts in levels.items():
        def write(batch: DataFrame, batch_id: int, level=level) -> None:
            cols = [F.col("aid"), F.col("event_type").cast("string")] + (
                [F.col("province")] if level == "province" else [])
            fields = batch.select(F.concat_ws("_", *cols).alias("field"), "counts")
            store.write(fields, COUNT_HASH, "field", "counts", batch_id=batch_id * 2 + (level == "province"))
        run_to_end(counts, write, f"{base}/checkpoint-{level}")


# The totals every word-count store ends with, in DuckDB SQL over the tables as views.
WORD_TOTALS_SQL = """
SELECT word, count(*) AS counts
FROM (SELECT unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM text_shards) GROUP BY word
"""
WORD_COUNT_TO_STORE_SQL = WORD_TOTALS_SQL
WORD_COUNT_TO_TABLE_SQL = WORD_TOTALS_SQL
WORD_COUNT_TO_INDEX_SQL = WORD_TOTALS_SQL


def stock_jumps_to_store(spark: SparkSession, folder: str, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Quote lines streamed, parsed, and change-rate jumps above 5 points kept in the ``Stock_Px_Rate_Change`` hash.

    The previous rate per stock lives in the state store and the hash is
    written per batch id, so a stop and restart from ``base`` resumes with
    nothing lost or repeated.  Returns the hash fields as read back.
    """
    from riverbed.plans.stocks import ALERT_HASH, JUMP_OVER, parse_lines
    from riverbed.streaming.alerts import previous_value_alerts
    configure(spark)
    store = HashStore(f"{base}/store")
    ticks = parse_lines(stream_table(spark, folder, "stock_ticks", max_files=files_per_batch)).where("valid")
    alerts = previous_value_alerts(ticks, "code", ["tick_time", "tick_id"], "tick_id", "rate", JUMP_OVER,
                                   carry=["time_text"])

    def write(batch: DataFrame, batch_id: int) -> None:
        fields = batch.select(F.concat("time_text", F.lit("___"), "code").alias("field"),
                              F.concat(F.col("previous").cast("string"), F.lit(" to "),
                                       F.col("current").cast("string")).alias("value"), "tick_id")
        store.write(fields, ALERT_HASH, "field", "value", order="tick_id", batch_id=batch_id)

    run_to_end(alerts, write, f"{base}/checkpoint", mode="append")
    return store.read(spark, ALERT_HASH)


def windowed_counts(stream: DataFrame, time: str, size: str, delay: str, keys: list[str] | None = None) -> DataFrame:
    """Event-time tumbling counts with a watermark of ``delay``: rows for windows already closed are dropped.

    In ``append`` mode a window is emitted once, when the watermark passes its
    end, and its state is then removed.
    """
    keys = keys or []
    return (stream.withWatermark(time, delay)
                  .groupBy(F.window(time, size).alias("w"), *keys)
                  .agg(F.count(F.lit(1)).cast("long").alias("events"))
                  .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events"))


def activity_counts_hash(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Campaign counts of both levels streamed into the ``ACT_COUNT`` hash, read back as (field, counts).

    Fields are ``aid_type`` for the activity level and ``aid_type_province``
    for the province level; values are totals, so replays overwrite them.
    """
    base = base or work_path(spark, "activity-hash")
    activity_counts_to_store(spark, folder, base)
    return HashStore(f"{base}/store").read(spark, COUNT_HASH).select(
        "field", F.col("value").cast("long").alias("counts"))


ACTIVITY_COUNTS_HASH_SQL = r"""
WITH e AS (SELECT DISTINCT event_id, aid, event_type,
                  NULLIF(regexp_replace(province, '^[ \t\n\r\f\x0B\x{3000}]+|[ \t\n\r\f\x0B\x{3000}]+$', '', 'g'), '')
                  AS province
           FROM activity_events WHERE aid IS NOT NULL AND event_type IS NOT NULL)
SELECT aid || '_' || CAST(event_type AS VARCHAR) AS field, count(*) AS counts FROM e GROUP BY aid, event_type
UNION ALL
SELECT aid || '_' || CAST(event_type AS VARCHAR) || '_' || province, count(*) FROM e
WHERE province IS NOT NULL GROUP BY aid, event_type, province
"""
