"""Streaming alerts over files arriving one per micro-batch equal the batch jobs."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from riverbed.functions.text import strip_ws
from riverbed.plans import sensors
from riverbed.streaming.alerts import previous_value_alerts, silence_alerts
from riverbed.tables import SENSOR_READINGS


def split_by_time(src, col, parts, folder):
    """Write ``src`` as ``parts`` files of consecutive time ranges (equal times stay together)."""
    df = pd.read_parquet(src).sort_values(col)
    cuts = df[col].quantile([i / parts for i in range(1, parts)]).tolist()
    os.makedirs(folder)
    bounds = [None, *cuts, None]
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        part = df[((df[col] > lo) if lo is not None else True) & ((df[col] <= hi) if hi is not None else True)]
        part.to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False)


def run_stream(df, base):
    q = (df.writeStream.format("parquet").option("checkpointLocation", os.path.join(base, "cp"))
         .outputMode("append").trigger(availableNow=True).start(os.path.join(base, "out")))
    q.awaitTermination()
    return q


def test_jump_alert_stream_equals_batch(spark, sf001):
    base = tempfile.mkdtemp(prefix="riverbed-test-")
    files = os.path.join(base, "in")
    split_by_time(os.path.join(sf001, "sensor_readings.parquet"), "ts_sec", 5, files)
    stream = (spark.readStream.schema(SENSOR_READINGS).option("maxFilesPerTrigger", 1).parquet(files)
              .withColumn("sensor_id", strip_ws("sensor_id")).where(F.col("temperature").isNotNull()))
    run_stream(previous_value_alerts(stream, "sensor_id", ["ts_sec", "reading_id"], "reading_id", "temperature",
                                     sensors.JUMP_OVER), base)
    got = sorted(map(tuple, spark.read.parquet(os.path.join(base, "out")).collect()))
    want = sorted(map(tuple, sensors.sensor_jump_alert(spark, sf001).collect()))
    assert got == want and got


def test_silent_sensor_alerts_before_it_reports_again(spark):
    """Readings made up for this test: sensor a falls silent after 10 s, while b goes on."""
    base = tempfile.mkdtemp(prefix="riverbed-test-")
    files = os.path.join(base, "in")
    os.makedirs(files)

    def arrive(number, *rows):
        frame = pd.DataFrame(rows, columns=["reading_id", "sensor_id", "ts_sec"])
        frame.to_parquet(os.path.join(files, f"part-{number}.parquet"), index=False)
        stream = (spark.readStream.schema("reading_id long, sensor_id string, ts_sec long").parquet(files)
                  .withColumn("event_time", F.timestamp_seconds("ts_sec")))
        run_stream(silence_alerts(stream), base)
        return sorted(map(tuple, spark.read.parquet(os.path.join(base, "out")).collect()))

    assert arrive(0, (1, "a", 0), (2, "a", 10), (3, "b", 12)) == []
    assert arrive(1, (4, "b", 65)) == []
    silent = [("a", 2, 70)]
    assert arrive(2, (5, "b", 100)) == silent
    assert arrive(3, (6, "a", 200), (7, "b", 150)) == silent
    assert arrive(4, (8, "a", 290), (9, "b", 205)) == [("a", 2, 70), ("a", 6, 260), ("b", 9, 265)]
