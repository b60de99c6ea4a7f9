"""Message topics: Kafka when its connector is on the classpath, or a stored log.

A stored log is any table with an offset column (an append-only queue
dump).  Reading from ``earliest`` returns every stored message once per
stored occurrence; ``latest`` returns only messages with offsets above the
highest one present when the read starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_topics(spark: SparkSession, servers: str, topics: Sequence[str], start: str = "earliest",
                streaming: bool = True, schema: StructType | None = None) -> DataFrame:
    """String values of Kafka topics, optionally parsed as JSON with a declared schema."""
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("subscribe", ",".join(topics)).option("startingOffsets", start).load())
    value = F.col("value").cast("string")
    if schema is None:
        return df.select(F.col("topic"), F.col("offset"), value.alias("value"))
    return df.select(F.from_json(value, schema).alias("m")).select("m.*")


def read_log(log: DataFrame, offset: str, start: str = "earliest") -> DataFrame:
    """Messages of a stored log from the earliest offset, or only those after the current latest."""
    if start == "earliest":
        return log
    if start == "latest":
        latest = log.agg(F.max(offset)).first()[0]
        return log.where(F.col(offset) > F.lit(latest)) if latest is not None else log
    raise ValueError("start must be 'earliest' or 'latest'")
