"""Text files as rows: lines of any files, and numbered lines of shard files ingested restartably.

``ingest_shards`` reads each shard file whole (one task per file, as a file
is the unit a shard writer produces), numbers its lines, and upserts them
by (shard, line_no) into a keyed table from a checkpointed stream.  The
stream's file log records which files are done, so after a stop the job
resumes with the files it has not read; new data arrives as new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import configure
from riverbed.sinks.keyed import KeyedTable


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line of the text files under ``path``, batch or as a stream of new files."""
    reader = spark.readStream.schema("value string") if streaming else spark.read
    return reader.text(path).withColumnRenamed("value", "line")


def numbered_lines(files: DataFrame) -> DataFrame:
    """(shard, line_no, line) from whole-file rows (``value`` and the file name as ``shard``)."""
    text = F.col("value")
    parts = F.split(text, "\n", -1)
    n = F.size(parts) - F.when(text.endswith("\n") | (text == ""), 1).otherwise(0)
    lines = F.slice(parts, 1, n)
    return files.select("shard", F.posexplode(lines).alias("pos", "line")).select(
        "shard", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def ingest_shards(spark: SparkSession, path: str, base: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest the shard files under ``path`` into ``base``; returns every (shard, line_no, line) ingested."""
    configure(spark)
    table = KeyedTable(f"{base}/lines", ["shard", "line_no"])
    reader = spark.readStream.schema("value string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.text(path, wholetext=True).select("value", F.col("_metadata.file_name").alias("shard"))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(numbered_lines(batch), batch_id)

    query = (files.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(write)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read(spark).select("shard", "line_no", "line")
