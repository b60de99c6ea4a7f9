"""A document index: bulk writes keyed by document id, and reads of the latest document per id.

Without a client, documents are appended to the index folder as JSON lines by Spark's own writer, so
the folder may be on any storage that Spark reaches.  Every document carries the version of its write,
such as a micro-batch's id; reads keep one document per id, that of the highest version, so replays never
duplicate.  A client (a search server's bulk API) gets ``(id, JSON)`` pairs in bulks from inside
each task instead.  Every document must carry an id.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Timestamps keep microseconds and their UTC offset in document JSON.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_documents(df: DataFrame, id_col: str, path: str | None = None, version: int = 0, bulk_size: int = 10,
                    client: Callable[[int, int], object] | None = None) -> int:
    """Index every row as a JSON document under its ``id_col``; returns the number of documents.

    A null id fails the write.  ``client(partition, attempt)`` gets ``bulk_size`` documents at a time.
    """
    if client is None and not path:
        raise ValueError("give an index folder or a client")
    missing = F.raise_error(F.lit(f"every document needs an id in {id_col}"))
    docs = df.select(F.coalesce(F.col(id_col).cast("string"), missing.cast("string")).alias("_id"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("doc"))
    if client is None:
        seen = Observation()
        (docs.observe(seen, F.count("*").alias("n"))
         .select("_id", F.lit(version).cast("long").alias("_version"), F.monotonically_increasing_id().alias("_seq"), "doc")
         .write.mode("append").json(path))
        return seen.get["n"]

    def send(batches):
        ctx = TaskContext.get()
        c = client(ctx.partitionId() if ctx else 0, ctx.attemptNumber() if ctx else 0)
        sent = 0
        for pdf in batches:
            pairs = list(zip(pdf["_id"].tolist(), pdf["doc"].tolist()))
            for i in range(0, len(pairs), bulk_size):
                c.bulk(pairs[i:i + bulk_size])
            sent += len(pairs)
        if hasattr(c, "close"):
            c.close()
        yield pd.DataFrame({"sent": [sent]})

    return docs.mapInPandas(send, "sent long").agg(F.sum("sent")).first()[0] or 0


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The index as rows of ``schema``: per id, the last document written."""
    raw = spark.read.schema("_id string, _version long, _seq long, doc string").json(path)
    last = raw.groupBy("_id").agg(F.max_by("doc", F.struct("_version", "_seq")).alias("doc"))
    return last.select(F.from_json("doc", schema, JSON_OPTIONS).alias("d")).select("d.*")
