"""Bursts summed up by stateful code over a stream against the batch job."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riverbed.plans import sensors
from riverbed.streaming.bursts import sensor_bursts


def test_streamed_bursts_equal_the_batch_job(spark, sf001, tmp_path):
    folder, base = f"{tmp_path}/in", f"{tmp_path}/out"
    readings = pq.read_table(os.path.join(sf001, "sensor_readings.parquet")).sort_by([("ts_sec", "ascending"), ("reading_id", "ascending")])
    os.makedirs(f"{folder}/sensor_readings.parquet")
    third = -(-len(readings) // 3)
    for n in range(3):
        path = f"{folder}/sensor_readings.parquet/part-{n}.parquet"
        pq.write_table(readings.slice(n * third, third), path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
        if n:
            found = sensor_bursts(spark, folder, base, max_files=1)
    streamed = found.collect()
    batch = {tuple(r) for r in sensors.sensor_burst_summaries(spark, sf001).collect()}
    summaries = {tuple(r)[:-1] for r in streamed}
    assert len(summaries) == len(streamed) and summaries <= batch
    ended = {b for b in batch if b[3] is not None}
    assert summaries >= {b for b in ended if b[3] < max(r["ts_sec"] for r in readings.select(["ts_sec"]).slice(len(readings) - 1).to_pylist())}
    hot = sensors.hot_readings(spark, sf001).select(F.col("reading_id")).collect()
    assert {i for r in streamed for i in r.hot_readings} <= {r.reading_id for r in hot} and any(r.hot_readings for r in streamed)
