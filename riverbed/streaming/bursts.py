"""User code per key over a stream, with state and timers: summaries of the bursts in which sensors report."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from riverbed.functions.text import strip_ws
from riverbed.plans.sensors import BURST_GAP_SECONDS, HOT_AT_LEAST
from riverbed.session import configure, work_path
from riverbed.streaming.jobs import run_to_end
from riverbed.tables import stream_table

BURST = {"sensor_id": "string", "burst_start_ts": "long", "last_ts": "long", "fire_ts": "long", "readings": "long",
         "max_temperature": "double", "hot_readings": "array<long>"}
BURST_COLUMNS = list(BURST)


class BurstSummaries(StatefulProcessor):
    """Emits a burst of one sensor once it has been silent for ``gap`` seconds.

    Kept between batches are the open burst's times, count and highest temperature as a value, its hot
    readings as a list, and a timer for the moment at which silence ends it.  How long a sensor goes on without a pause
    doesn't matter: its readings are summed up batch by batch.
    """

    def __init__(self, gap: int, hot: float):
        self.gap, self.hot = gap, hot

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.burst = handle.getValueState("burst", "start long, last long, readings long, highest double")
        self.hot_readings = handle.getListState("hot_readings", "reading_id long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True).sort_values(["ts_sec", "reading_id"])
        burst, hot, ended = self.burst.get(), [], []
        if burst is not None:
            hot = [reading for reading, in self.hot_readings.get()]
            self.handle.deleteTimer(self._deadline(burst) * 1000)
        for _, readings in new.groupby((new["ts_sec"].diff() >= self.gap).cumsum()):
            times = readings["ts_sec"]
            if burst is not None and times.iloc[0] >= self._deadline(burst):
                ended.append(self._summary(key, burst, hot))
                burst, hot = None, []
            start, last, count, highest = burst or (times.iloc[0], times.iloc[-1], 0, readings["temperature"].iloc[0])
            burst = (int(min(start, times.iloc[0])), int(max(last, times.iloc[-1])), count + len(readings),
                     float(max(highest, readings["temperature"].max())))
            hot += readings.loc[readings["temperature"] >= self.hot, "reading_id"].tolist()
        self.burst.update(burst)
        self.hot_readings.put([(reading,) for reading in hot]) if hot else self.hot_readings.clear()
        self.handle.registerTimer(self._deadline(burst) * 1000)
        if ended:
            yield pd.DataFrame(ended, columns=BURST_COLUMNS)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        hot = [reading for reading, in self.hot_readings.get()]
        yield pd.DataFrame([self._summary(key, self.burst.get(), hot)], columns=BURST_COLUMNS)
        self.burst.clear()
        self.hot_readings.clear()

    def close(self) -> None:
        pass

    def _deadline(self, burst: tuple) -> int:
        return burst[1] + self.gap

    def _summary(self, key: tuple, burst: tuple, hot: list[int]) -> tuple:
        start, last, count, highest = burst
        return key[0], start, last, self._deadline(burst), count, highest, hot


def sensor_bursts(spark: SparkSession, folder: str, base: str | None = None, max_files: int | None = None,
                  delay: str = "0 seconds") -> DataFrame:
    """Summaries of all bursts that have ended so far, over the readings that arrived since the last run and before.

    ``base`` keeps state and results between runs.  Readings more than ``delay`` behind are too late to count.  A task
    takes in a sensor's readings of one batch at a time, so ``max_files`` bounds its memory.
    """
    configure(spark)
    base = base or work_path(spark, "bursts")
    readings = (stream_table(spark, folder, "sensor_readings", max_files=max_files)
                .withColumn("sensor_id", strip_ws("sensor_id")).where("sensor_id is not null and temperature is not null")
                .select("sensor_id", "reading_id", "ts_sec", "temperature", F.timestamp_seconds("ts_sec").alias("event_time"))
                .withWatermark("event_time", delay))
    bursts = readings.groupBy("sensor_id").transformWithStateInPandas(
        BurstSummaries(BURST_GAP_SECONDS, HOT_AT_LEAST), ", ".join(f"{name} {kind}" for name, kind in BURST.items()), "Append", "EventTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/bursts/batch={batch_id}")

    run_to_end(bursts, write, f"{base}/checkpoint", mode="append")
    return spark.read.parquet(f"{base}/bursts").drop("batch")
