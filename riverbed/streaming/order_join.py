"""The window join of order lines to order headers over two streams of binlog messages.

Each log is first split into on-time rows, late rows and malformed messages, every one a table that can be read back.
Whether a row is late depends on all messages before it in its log, so the highest time so far is carried from
batch to batch.  The on-time rows of both logs then meet in a stream-to-stream outer join.  It keeps a
line until the watermarks of both logs have passed its window, and then emits it without a header if none came.

Messages must arrive in the order of their ``msg_id``.  Every batch writes folders of its own, so a batch that is repeated
after a failure replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.running import balanced_chunk
from riverbed.operators.windows import watermark_drops
from riverbed.plans.orders import (HEADER_FIELDS, JOIN_DELAY_SECONDS, JOIN_WINDOW_SECONDS, JOINED_COLUMNS, LINE_FIELDS,
                                   change_rows, header_columns, line_columns)
from riverbed.session import configure
from riverbed.streaming.jobs import run_to_end
from riverbed.tables import stream_table

ON_TIME, LATE, REJECTS, PROGRESS, JOINED = "on_time", "late", "rejects", "progress", "joined"

# Per log: its table, the fields of its rows and the order's id among them.
LOGS = {"lines": ("order_detail_log", LINE_FIELDS, "order_id"), "headers": ("order_main_log", HEADER_FIELDS, "oid")}


def _progress_before(spark: SparkSession, path: str, batch_id: int) -> tuple:
    """The highest ``msg_id`` and ``update_time`` of the batches before this one."""
    if not batch_id:
        return None, None
    written = spark.read.parquet(f"{path}/{PROGRESS}").where(F.col("batch") < batch_id)
    return tuple(written.agg(F.max("msg_id"), F.max("update_time")).first())


def split_log(spark: SparkSession, folder: str, base: str, log: str, max_files: int | None = None) -> None:
    """Write all new messages of a log as on-time rows, late rows and rejects."""
    table, fields, key = LOGS[log]
    path = f"{base}/{log}"

    def split(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{path}/{name}/batch={batch_id}")

        last, highest = _progress_before(spark, path, batch_id)
        # A message that was delivered before comes out again with its first offset.
        new = (batch if last is None else batch.where(F.col("msg_id") > last)).persist()
        rows, rejects = change_rows(new, fields)
        kept = rows.where(F.col("op").isin("INSERT", "UPDATE") & F.col(key).isNotNull() & F.col("update_time").isNotNull())
        tagged = watermark_drops(kept, ["msg_id"], balanced_chunk(new.select("msg_id"), [], "msg_id"), "update_time",
                                 JOIN_WINDOW_SECONDS, JOIN_DELAY_SECONDS, "range", F.lit(highest).cast("timestamp"))
        write(tagged.where(~F.col("dropped")).drop("dropped", "window_start", "window_end"), ON_TIME)
        write(tagged.where("dropped").drop("dropped"), LATE)
        write(rejects, REJECTS)
        reached = (new.agg(F.max("msg_id")).first()[0], kept.agg(F.max("update_time")).first()[0])
        write(spark.createDataFrame([reached], "msg_id long, update_time timestamp"), PROGRESS)
        new.unpersist()

    messages = stream_table(spark, folder, table, max_files=max_files)
    first = messages.groupBy("message").agg(F.min("msg_id").alias("msg_id"))
    run_to_end(first, split, f"{path}/checkpoint")


def _on_time_stream(spark: SparkSession, base: str, log: str) -> DataFrame:
    """The on-time rows of a log as a stream, with their window as the column that carries the watermark."""
    path = f"{base}/{log}/{ON_TIME}"
    rows = spark.readStream.schema(spark.read.parquet(path).drop("batch").schema).parquet(f"{path}/batch=*")
    seen = rows.withWatermark("update_time", f"{JOIN_DELAY_SECONDS} seconds").withColumn(
        f"{log}_window", F.window("update_time", f"{JOIN_WINDOW_SECONDS} seconds"))
    # A computed time carries no watermark of its own, by which rows of an open window would be dropped.
    return seen.withColumn("update_time", F.timestamp_micros(F.unix_micros("update_time")))


def join_orders(spark: SparkSession, folder: str, base: str, max_files: int | None = None) -> DataFrame:
    """Join all messages that are new since the last run, and return everything joined so far.

    Lines without a header in their window appear once the window is closed.  ``base`` keeps the state between runs;
    late rows and rejects of each log are read by ``read_split``.
    """
    configure(spark)
    for log in LOGS:
        split_log(spark, folder, base, log, max_files)
    lines = _on_time_stream(spark, base, "lines").select("lines_window", *line_columns())
    headers = _on_time_stream(spark, base, "headers").select("headers_window", *header_columns())
    same = (F.col("order_id") == F.col("oid")) & (F.col("lines_window") == F.col("headers_window"))
    joined = lines.join(headers, same, "left").select(*JOINED_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/{JOINED}/batch={batch_id}")

    run_to_end(joined, write, f"{base}/{JOINED}-checkpoint", mode="append")
    return spark.read.parquet(f"{base}/{JOINED}").drop("batch")


def read_split(spark: SparkSession, base: str, log: str, part: str) -> DataFrame:
    """The ``LATE`` rows, ``ON_TIME`` rows or ``REJECTS`` of a log ("lines" or "headers"), with the batch of each."""
    return spark.read.parquet(f"{base}/{log}/{part}")
