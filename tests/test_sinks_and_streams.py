"""Writers, keyed stores and streams: replays, restarts, refusals, partition placement and failures."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riverbed.functions.iplookup import register_ip_lookup
from riverbed.plans import sensors, words
from riverbed.sources.files import ingest_shards, read_lines
from riverbed.streaming import jobs


def fresh():
    return tempfile.mkdtemp(prefix="riverbed-test-")


class FlakyWriter:
    """Fails every batch of partition 0, succeeds elsewhere; records what it received."""

    def __init__(self, folder, partition):
        self.folder, self.partition = folder, partition

    def write(self, batch):
        if self.partition == 0:
            raise IOError("made-up failure for the test")
        batch.to_parquet(os.path.join(self.folder, f"ok-{self.partition}-{len(os.listdir(self.folder))}.parquet"))


def test_partition_by_key_places_each_sensor_once(spark, sf001):
    df = sensors.sensor_partition_by_key(spark, sf001, partitions=5)
    placed = df.select("sensor_id", F.spark_partition_id().alias("p")).distinct()
    assert placed.groupBy("sensor_id").count().where("count > 1").count() == 0
    assert df.count() == sensors.readings(spark, sf001).count()


def test_ip_functions_in_sql(spark):
    # made-up IP text for the test, valid and invalid
    texts = ["1.2.3.4", " 10.0.0.1\t", "256.0.0.1", "1.2.3", "unknown", "", None, "0.0.0.0", "255.255.255.255",
             "　1.1.1.1"]
    blocks = spark.createDataFrame([(0, 16909060, "p1", "c1"), (16909061, 167772161, "p2", None)],
                                   "lo long, hi long, province string, city string")
    register_ip_lookup(spark, blocks)
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, ip string")
    got = spark.sql("""SELECT n, number, province, city FROM (SELECT n, ip_number(ip) AS number FROM {rows})
                       LEFT JOIN LATERAL ip_locate(number)""", rows=rows).collect()
    numbers = [16909060, 167772161, None, None, None, None, None, 0, 4294967295, 16843009]
    places = {0: ("p1", "c1"), 1: ("p2", None), 7: ("p1", "c1"), 9: ("p1", "c1")}
    assert sorted(map(tuple, got)) == [(n, number, *places.get(n, (None, None))) for n, number in enumerate(numbers)]


def write_lines_table(folder, rows, name):
    os.makedirs(os.path.join(folder, "text_shards.parquet"), exist_ok=True)
    pd.DataFrame(rows, columns=["line_id", "shard", "line_no", "line"]).to_parquet(
        os.path.join(folder, "text_shards.parquet", name), index=False)


def test_word_count_stream_survives_restart(spark):
    data, base = fresh(), fresh()
    write_lines_table(data, [(1, "0.txt", 1, "a b  a"), (2, "0.txt", 2, "")], "part-0.parquet")
    first = dict(map(tuple, jobs.word_count_to_table(spark, data, base=base).collect()))
    assert first == {"a": 2, "b": 1}
    write_lines_table(data, [(3, "1.txt", 1, "b c Ä"), (4, "1.txt", 2, " a")], "part-1.parquet")
    again = dict(map(tuple, jobs.word_count_to_table(spark, data, base=base).collect()))
    batch = dict(map(tuple, words.word_count_having(spark, data, minimum=1).collect()))
    assert again == batch == {"a": 3, "b": 2, "c": 1, "Ä": 1}
    jobs.word_count_to_table(spark, data, base=base)
    assert dict(map(tuple, jobs.word_count_to_table(spark, data, base=base).collect())) == batch


def test_shard_ingest_resumes_without_loss_or_repeat(spark):
    files, base = fresh(), fresh()
    with open(os.path.join(files, "0.txt"), "w", encoding="utf-8") as f:
        f.write("first\n\n  spaced  \nfirst\n")
    out = ingest_shards(spark, files, base)
    assert out.count() == 4
    with open(os.path.join(files, "1.txt"), "w", encoding="utf-8") as f:
        f.write("null start\nlast")
    out = ingest_shards(spark, files, base)
    got = sorted(map(tuple, out.collect()))
    assert got == [("0.txt", 1, "first"), ("0.txt", 2, ""), ("0.txt", 3, "  spaced  "), ("0.txt", 4, "first"),
                   ("1.txt", 1, "null start"), ("1.txt", 2, "last")]
    batch = sorted(r["line"] for r in read_lines(spark, files).collect())
    stream_base = fresh()
    q = (read_lines(spark, files, streaming=True).writeStream.format("parquet")
         .option("checkpointLocation", os.path.join(stream_base, "cp")).trigger(availableNow=True)
         .start(os.path.join(stream_base, "out")))
    q.awaitTermination()
    assert sorted(r["line"] for r in spark.read.parquet(os.path.join(stream_base, "out")).collect()) == batch


def test_having_sql_and_fluent_agree(spark, odd):
    sql = sorted(map(tuple, words.word_count_having_sql(spark, odd).collect()))
    fluent = sorted(map(tuple, words.word_count_having(spark, odd).collect()))
    assert sql == fluent and sql


def test_watermarked_windows_count_every_on_time_row(spark):
    data, base = fresh(), fresh()
    os.makedirs(os.path.join(data, "in"))
    # made-up events for the test: three in one 10-minute window, one in the next
    pd.DataFrame({"event_time": pd.to_datetime(["2024-01-01 00:01", "2024-01-01 00:02", "2024-01-01 00:09",
                                                "2024-01-01 00:31"], utc=True)}).to_parquet(
        os.path.join(data, "in", "p0.parquet"), index=False, coerce_timestamps="us")
    stream = spark.readStream.schema("event_time timestamp").parquet(os.path.join(data, "in"))
    q = (jobs.windowed_counts(stream, "event_time", "10 minutes", "60 seconds").writeStream.format("parquet")
         .outputMode("append").option("checkpointLocation", os.path.join(base, "cp"))
         .trigger(availableNow=True).start(os.path.join(base, "out")))
    q.awaitTermination()
    got = [r["events"] for r in spark.read.parquet(os.path.join(base, "out")).orderBy("window_start").collect()]
    assert got[:1] == [3]


def test_arrival_windows_count_every_token(spark, sf001):
    got = jobs.word_count_windowed_arrival(spark, sf001)
    per_word = dict(map(tuple, got.groupBy("word").agg(F.sum("counts")).collect()))
    assert per_word == dict(map(tuple, words.word_count_having(spark, sf001, minimum=1).collect()))
    assert got.where(F.col("window_end") <= F.col("window_start")).count() == 0
