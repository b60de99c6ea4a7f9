"""Declared schemas of the input tables and readers for them.

Readers always pass an explicit schema, so a scan never infers types and a
stream can be started on the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACTIVITY_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("uid", T.StringType()),
    T.StructField("aid", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.IntegerType()),
    T.StructField("province", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("ip", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
])

ACTIVITY_CATALOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("a_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("gmt_create", T.TimestampType()),
    T.StructField("gmt_modified", T.TimestampType()),
    T.StructField("last_update", T.TimestampType()),
])

CHANGE_LOG = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("change_time", T.TimestampType()),
    T.StructField("message", T.StringType()),
])

BINLOG = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("kafka_time", T.TimestampType()),
    T.StructField("message", T.StringType()),
])

ORDER_STATES = T.StructType([
    T.StructField("state_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("state_time", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
])

USER_LOGINS = T.StructType([
    T.StructField("login_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("login_time", T.TimestampType()),
])

IP_BLOCKS = T.StructType([
    T.StructField("block_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("device_mac", T.StringType()),
    T.StructField("ts_sec", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("dampness", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("pay_time", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
])

STOCK_TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

TEXT_SHARDS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("shard", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SEARCH_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("postdate", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("birthday", T.DateType()),
    T.StructField("interests", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("location", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ])),
])

def _replies(*request: T.StructField) -> T.StructType:
    """Recorded replies of a remote service: what was asked, the HTTP status and the body."""
    return T.StructType([T.StructField("reply_id", T.LongType()), *request, T.StructField("status", T.IntegerType()),
                         T.StructField("body", T.StringType())])


SCHEMAS = {
    "geocode_replies": _replies(T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())),
    "name_replies": _replies(T.StructField("a_id", T.StringType())),
    "score_replies": _replies(T.StructField("request", T.StringType())),
    "activity_events": ACTIVITY_EVENTS,
    "activity_catalog": ACTIVITY_CATALOG,
    "activity_dict_log": CHANGE_LOG,
    "order_main_log": BINLOG,
    "order_detail_log": BINLOG,
    "order_states": ORDER_STATES,
    "user_logins": USER_LOGINS,
    "ip_blocks": IP_BLOCKS,
    "sensor_readings": SENSOR_READINGS,
    "payments": PAYMENTS,
    "stock_ticks": STOCK_TICKS,
    "text_shards": TEXT_SHARDS,
    "search_docs": SEARCH_DOCS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """The same table as a file stream: every file under it is one unit of new data.

    A table stored as a single file is watched through a one-name glob, since a
    file stream watches folders.
    """
    path = table_path(folder, name)
    if not os.path.isdir(path):
        path = f"{folder.rstrip('/')}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
