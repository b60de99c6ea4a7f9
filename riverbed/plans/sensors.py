"""Sensor jobs: routing, count and time windows, running extremes, alerts and event sequences.

Every job reads ``sensor_readings``.  The sensor key is ``sensor_id`` with
surrounding white space removed; readings are ordered within a sensor by
``(ts_sec, reading_id)``.  Order-dependent work is chunked by ranges of
``ts_sec`` sized from the data, so the hot sensors are spread over many tasks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import strip_ws
from riverbed.functions.time import with_event_time
from riverbed.operators.aggregate import keep_keys
from riverbed.operators.process import aggregate_with, process_by_key, segments
from riverbed.operators.running import balanced_chunk, running, with_previous
from riverbed.operators.windows import count_window
from riverbed.tables import read_table

KEY = ["sensor_id"]
ORDER = ["ts_sec", "reading_id"]

# Thresholds of the sensor rules, in degrees Celsius and seconds.
FREEZING_BELOW = 32.0
WARM_ABOVE = 30.0
HIGH_ABOVE = 30.0
JUMP_OVER = 10.0
HOT_AT_LEAST = 40.0
HEAT_WITHIN_SECONDS = 180
RISE_HOLD_SECONDS = 10
BURST_GAP_SECONDS = 10
SILENCE_SECONDS = 60

_WS = r"'^[ \t\n\r\f\x0B\x{3000}]+|[ \t\n\r\f\x0B\x{3000}]+$'"
_SENSOR = f"regexp_replace(sensor_id, {_WS}, '', 'g')"


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def keyed(spark: SparkSession, folder: str, with_temperature: bool = True) -> DataFrame:
    """Readings keyed by trimmed ``sensor_id``; by default only those with a temperature."""
    r = readings(spark, folder).withColumn("sensor_id", strip_ws("sensor_id"))
    return keep_keys(r, ["temperature"]) if with_temperature else r


def _chunk(spark: SparkSession, folder: str):
    """Chunks of ``ts_sec`` cut at quantiles of all readings."""
    return balanced_chunk(readings(spark, folder).select("ts_sec"), [], "ts_sec")


def _order_key():
    return F.struct(*[F.col(c) for c in ORDER])


# --- projections and routing ---------------------------------------------------

def sensor_time_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """``event_time``, ``epoch_ms`` and UTC ``day`` from epoch seconds."""
    out = with_event_time(readings(spark, folder), "ts_sec", "epoch_s")
    return out.select("reading_id", "event_time", "epoch_ms", "day")


SENSOR_TIME_NORMALIZE_SQL = """
SELECT reading_id, to_timestamp(ts_sec) AS event_time, ts_sec * 1000 AS epoch_ms,
       CAST(to_timestamp(ts_sec) AS DATE) AS day FROM sensor_readings
"""


def divert(df: DataFrame, predicate) -> tuple[DataFrame, DataFrame]:
    """(main, side): rows where ``predicate`` holds leave the main stream; a null predicate stays."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.where(~hit), df.where(hit)


def cold_routes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    r = keyed(spark, folder, with_temperature=False).select("reading_id", "sensor_id", "temperature")
    main, side = divert(r, F.col("temperature") < FREEZING_BELOW)
    main = main.withColumn("route", F.lit("main")).withColumn("alert", F.lit(None).cast("string"))
    side = side.withColumn("route", F.lit("side")).withColumn(
        "alert", F.concat(F.lit("freezing alert for "), F.col("sensor_id")))
    return main, side


def write_routes(main: DataFrame, side: DataFrame, path: str) -> None:
    """Write the main and side outputs to their own folders under ``path``."""
    main.write.mode("errorifexists").parquet(f"{path}/main")
    side.write.mode("errorifexists").parquet(f"{path}/side")


def sensor_cold_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its route: freezing readings go to the side output as alerts."""
    main, side = cold_routes(spark, folder)
    return main.unionByName(side)


SENSOR_COLD_SIDE_OUTPUT_SQL = f"""
SELECT reading_id, {_SENSOR} AS sensor_id, temperature,
       CASE WHEN temperature < 32 THEN 'side' ELSE 'main' END AS route,
       CASE WHEN temperature < 32 THEN 'freezing alert for ' || {_SENSOR} END AS alert
FROM sensor_readings
"""


def sensor_connect_status(spark: SparkSession, folder: str) -> DataFrame:
    """Warm and cool readings, two differently shaped streams, mapped to one status schema."""
    r = keyed(spark, folder)
    warm = r.where(F.col("temperature") > WARM_ABOVE).select("reading_id", "sensor_id", "temperature")
    cool = r.where(F.col("temperature") <= WARM_ABOVE).select("reading_id", "sensor_id")
    warm_status = warm.select("reading_id", "sensor_id", "temperature", F.lit("warning").alias("status"))
    cool_status = cool.select("reading_id", "sensor_id", F.lit(None).cast("double").alias("temperature"),
                              F.lit("healthy").alias("status"))
    return warm_status.unionByName(cool_status)


SENSOR_CONNECT_STATUS_SQL = f"""
SELECT reading_id, {_SENSOR} AS sensor_id, CASE WHEN temperature > 30 THEN temperature END AS temperature,
       CASE WHEN temperature > 30 THEN 'warning' ELSE 'healthy' END AS status
FROM sensor_readings WHERE temperature IS NOT NULL
"""


def route(df: DataFrame, rules: dict[str, object], name: str = "tags") -> DataFrame:
    """Tag each row with the names of the rules it satisfies (an array column)."""
    tags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(tag)) for tag, cond in rules.items()])
    return df.withColumn(name, F.filter(tags, lambda t: t.isNotNull()))


def select_routes(df: DataFrame, *tags: str, name: str = "tags") -> DataFrame:
    return df.where(F.arrays_overlap(F.col(name), F.array(*[F.lit(t) for t in tags])))


def sensor_split_select(spark: SparkSession, folder: str) -> DataFrame:
    """Readings tagged high (above 30) or low, selected by both tags."""
    r = readings(spark, folder).select("reading_id", "temperature")
    tagged = route(r, {"high": F.col("temperature") > HIGH_ABOVE,
                       "low": F.col("temperature") <= HIGH_ABOVE})
    chosen = select_routes(tagged, "high", "low")
    return chosen.select("reading_id", "temperature", F.col("tags")[0].alias("tag"))


SENSOR_SPLIT_SELECT_SQL = """
SELECT reading_id, temperature, CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS tag
FROM sensor_readings WHERE temperature IS NOT NULL
"""


def sensor_partition_by_key(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Rows unchanged, hash-partitioned so equal ``sensor_id`` values share a partition."""
    r = readings(spark, folder)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return r.repartition(n, "sensor_id")


SENSOR_PARTITION_BY_KEY_SQL = "SELECT * FROM sensor_readings"


# --- aggregates and count windows --------------------------------------------------

def _avg_create():
    return (0.0, 0)


def _avg_add(acc, pdf):
    t = pdf["temperature"]
    return (acc[0] + float(t.sum(skipna=True)), acc[1] + int(t.count()))


def _avg_merge(a, b):
    return (a[0] + b[0], a[1] + b[1])


def _avg_result(acc):
    return (int(acc[1]), (acc[0] / acc[1]) if acc[1] else None)


def sensor_custom_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per sensor by a (sum, count) accumulator, partials merged across partitions."""
    r = keyed(spark, folder, with_temperature=False).select("sensor_id", "temperature")
    return aggregate_with(r, KEY, _avg_create, _avg_add, _avg_merge, _avg_result,
                          "total double, n long", "readings long, avg_temperature double")


SENSOR_CUSTOM_AVERAGE_SQL = f"""
SELECT {_SENSOR} AS sensor_id, count(temperature) AS readings, avg(temperature) AS avg_temperature
FROM sensor_readings GROUP BY {_SENSOR}
"""


def sensor_count_window_sum(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Sum of each full run of ``size`` readings per sensor."""
    r = keyed(spark, folder)
    out = count_window(r, KEY, ORDER, _chunk(spark, folder), size, {
        "last_reading_id": F.max_by("reading_id", _order_key()),
        "total": F.sum("temperature"),
    })
    return out.select("sensor_id", "window_no", "last_reading_id", "total")


SENSOR_COUNT_WINDOW_SUM_SQL = f"""
WITH r AS (SELECT {_SENSOR} AS sensor_id, reading_id, ts_sec, temperature FROM sensor_readings
           WHERE temperature IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_sec, reading_id) - 1 AS i FROM r)
SELECT sensor_id, i // 5 AS window_no, arg_max(reading_id, i) AS last_reading_id, sum(temperature) AS total
FROM n GROUP BY sensor_id, i // 5 HAVING count(*) = 5
"""


def sensor_global_count_window(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Sum of each full run of ``size`` readings of the whole stream, numbered by a chunked row index."""
    r = readings(spark, folder)
    out = count_window(r, [], ORDER, _chunk(spark, folder), size, {
        "first_reading_id": F.min_by("reading_id", _order_key()),
        "last_reading_id": F.max_by("reading_id", _order_key()),
        "total": F.sum("temperature"),
    })
    return out.select("window_no", "first_reading_id", "last_reading_id", "total")


SENSOR_GLOBAL_COUNT_WINDOW_SQL = """
WITH n AS (SELECT *, row_number() OVER (ORDER BY ts_sec, reading_id) - 1 AS i FROM sensor_readings)
SELECT i // 5 AS window_no, arg_min(reading_id, i) AS first_reading_id, arg_max(reading_id, i) AS last_reading_id,
       sum(temperature) AS total
FROM n GROUP BY i // 5 HAVING count(*) = 5
"""


def window_min(r: DataFrame, size: int = 15, step: int = 5, offset: int = 0) -> DataFrame:
    """Lowest temperature and its time per sensor in ``size``-second windows every ``step`` seconds.

    Windows start at every ``s`` with ``s = offset (mod step)``; an offset
    such as -8 hours aligns windows to a local clock.  On ties the later
    reading wins.  Each reading is copied into the ``size / step`` windows
    holding it.
    """
    shift = offset % step
    base = F.floor((F.col("ts_sec") - shift) / step) * step + shift
    starts = F.transform(F.sequence(F.lit(0), F.lit(size // step - 1)), lambda k: base - k * step)
    w = r.withColumn("window_start", F.explode(F.transform(starts, lambda v: v.cast("long"))))
    pick = F.min(F.struct(F.col("temperature").alias("t"), (-F.col("ts_sec")).alias("nts"),
                          (-F.col("reading_id")).alias("nid")))
    out = w.groupBy("sensor_id", "window_start").agg(pick.alias("_m"))
    return out.select("sensor_id", "window_start", (F.col("window_start") + size).alias("window_end"),
                      F.col("_m.t").alias("min_temperature"), (-F.col("_m.nts")).alias("min_ts"))


def sensor_window_min(spark: SparkSession, folder: str, size: int = 15, step: int = 5, offset: int = 0) -> DataFrame:
    """Lowest temperature and its time per sensor in 15-second windows sliding every 5 seconds."""
    return window_min(keyed(spark, folder), size, step, offset)


SENSOR_WINDOW_MIN_SQL = f"""
WITH r AS (SELECT {_SENSOR} AS sensor_id, reading_id, ts_sec, temperature FROM sensor_readings
           WHERE temperature IS NOT NULL),
w AS (SELECT *, (ts_sec // 5) * 5 - 5 * k AS window_start FROM r, (VALUES (0), (1), (2)) AS ks(k))
SELECT sensor_id, window_start, window_start + 15 AS window_end, min(temperature) AS min_temperature,
       arg_min(ts_sec, (temperature, -ts_sec, -reading_id)) AS min_ts
FROM w GROUP BY sensor_id, window_start
"""


def sensor_window_min_offset(spark: SparkSession, folder: str) -> DataFrame:
    """The lowest temperature of the same windows, counted from a local midnight eight hours off UTC."""
    return sensor_window_min(spark, folder, offset=-8 * 3600)


# An offset by a multiple of the step leaves every window where it was.
SENSOR_WINDOW_MIN_OFFSET_SQL = SENSOR_WINDOW_MIN_SQL


# --- running aggregates ------------------------------------------------------------

def sensor_running_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Highest and lowest temperature so far per sensor, and the earliest reading holding the lowest."""
    r = keyed(spark, folder)
    low = F.struct(F.col("temperature").alias("t"), F.col("ts_sec").alias("ts"), F.col("reading_id").alias("id"))
    out = running(r, KEY, ORDER, _chunk(spark, folder), {"max_so_far": ("max", F.col("temperature")), "_low": ("min", low)})
    return out.select("reading_id", "sensor_id", "max_so_far", F.col("_low.t").alias("min_so_far"),
                      F.col("_low.id").alias("min_reading_id"))


SENSOR_RUNNING_EXTREMES_SQL = f"""
WITH r AS (SELECT {_SENSOR} AS sensor_id, reading_id, ts_sec, temperature FROM sensor_readings
           WHERE temperature IS NOT NULL)
SELECT reading_id, sensor_id, max(temperature) OVER w AS max_so_far, min(temperature) OVER w AS min_so_far,
       arg_min(reading_id, (temperature, ts_sec, reading_id)) OVER w AS min_reading_id
FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_sec, reading_id ROWS UNBOUNDED PRECEDING)
"""


def sensor_running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Running reduce: the first reading passes; the n-th gives first time + n - 1 and its value + 10."""
    r = keyed(spark, folder)
    out = running(r, KEY, ORDER, _chunk(spark, folder), {"_n": ("count", F.lit(1)), "_first_ts": ("min", F.col("ts_sec"))})
    first = F.col("_n") == 1
    return out.select(
        "reading_id", "sensor_id",
        F.when(first, F.col("ts_sec")).otherwise(F.col("_first_ts") + F.col("_n") - 1).cast("long").alias("reduced_ts"),
        F.when(first, F.col("temperature")).otherwise(F.col("temperature") + 10).alias("reduced_temperature"))


SENSOR_RUNNING_REDUCE_SQL = f"""
WITH r AS (SELECT {_SENSOR} AS sensor_id, reading_id, ts_sec, temperature FROM sensor_readings
           WHERE temperature IS NOT NULL),
n AS (SELECT *, row_number() OVER w AS n, first_value(ts_sec) OVER w AS f
      FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_sec, reading_id ROWS UNBOUNDED PRECEDING))
SELECT reading_id, sensor_id, CASE WHEN n = 1 THEN ts_sec ELSE f + n - 1 END AS reduced_ts,
       CASE WHEN n = 1 THEN temperature ELSE temperature + 10 END AS reduced_temperature
FROM n
"""


# --- alerts --------------------------------------------------------------------------

def with_previous_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a temperature, each with the sensor's previous such reading as ``_prev``."""
    r = keyed(spark, folder).select("reading_id", "sensor_id", "ts_sec", "temperature")
    return with_previous(r, KEY, ORDER, _chunk(spark, folder), ["reading_id", "ts_sec", "temperature"], name="_prev")


def sensor_jump_alert(spark: SparkSession, folder: str, threshold: float = JUMP_OVER) -> DataFrame:
    """Readings differing from the sensor's previous reading by more than ``threshold``."""
    p = with_previous_reading(spark, folder)
    hit = F.abs(F.col("temperature") - F.col("_prev.temperature")) > threshold
    return p.where(hit).select("sensor_id", "reading_id", F.col("_prev.temperature").alias("previous"),
                               F.col("temperature").alias("current"))


_PREV_SQL = f"""
WITH r AS (SELECT {_SENSOR} AS sensor_id, reading_id, ts_sec, temperature FROM sensor_readings
           WHERE temperature IS NOT NULL),
p AS (SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_sec, reading_id) AS previous FROM r)
"""

SENSOR_JUMP_ALERT_SQL = _PREV_SQL + """
SELECT sensor_id, reading_id, previous, temperature AS current FROM p WHERE abs(temperature - previous) > 10
"""


def sensor_rise_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Readings strictly above the sensor's previous reading."""
    p = with_previous_reading(spark, folder)
    return p.where(F.col("temperature") > F.col("_prev.temperature")).select(
        "sensor_id", "reading_id", F.col("_prev.temperature").alias("previous"), F.col("temperature").alias("current"))


SENSOR_RISE_ALERT_SQL = _PREV_SQL + """
SELECT sensor_id, reading_id, previous, temperature AS current FROM p WHERE temperature > previous
"""


def _sustained_rise_segments(hold: int, horizon: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        sid = pdf["sensor_id"].iloc[0]
        deadline, armed_by, current = None, None, None
        for seg, rid, ts, rise, fall in zip(pdf["segment"].to_numpy(), pdf["reading_id"].to_numpy(),
                                            pdf["ts_sec"].to_numpy(), pdf["_rise"].to_numpy(),
                                            pdf["_fall"].to_numpy()):
            if seg != current:
                deadline, current = None, seg
            if deadline is not None and ts >= deadline:
                out.append((sid, armed_by, deadline))
                deadline = None
            if rise and deadline is None:
                deadline, armed_by = int(ts) + hold, int(rid)
            elif fall:
                deadline = None
        if deadline is not None and deadline <= horizon:
            out.append((sid, armed_by, deadline))
        return pd.DataFrame(out, columns=["sensor_id", "arm_reading_id", "fire_ts"])
    return fn


def sensor_sustained_rise(spark: SparkSession, folder: str, hold: int = RISE_HOLD_SECONDS) -> DataFrame:
    """Alert when a rise is not followed by a fall within ``hold`` seconds.

    A rise arms a deadline when none is armed; a fall clears it; the deadline
    fires before the first reading at or after it, or at the end of the input
    when it lies at or before the latest time in the table.  A fall always
    leaves the state empty, so each sensor is cut into stretches that end at a
    fall and each stretch is processed on its own.
    """
    horizon = readings(spark, folder).agg(F.max("ts_sec")).first()[0]
    p = with_previous_reading(spark, folder)
    p = (p.withColumn("_rise", F.coalesce(F.col("temperature") > F.col("_prev.temperature"), F.lit(False)))
          .withColumn("_fall", F.coalesce(F.col("temperature") < F.col("_prev.temperature"), F.lit(False))))
    seg = segments(p, KEY, ORDER, _chunk(spark, folder), F.col("_fall"))
    seg = seg.select("sensor_id", "reading_id", "ts_sec", "_rise", "_fall", "segment")
    # A stretch ending in a fall always ends disarmed, so only a sensor's last stretch can fire at the end.
    return process_by_key(seg, KEY, ORDER, "segment", _sustained_rise_segments(hold, int(horizon or 0)),
                          "sensor_id string, arm_reading_id long, fire_ts long")


def sensor_burst_summaries(spark: SparkSession, folder: str, gap: int = BURST_GAP_SECONDS) -> DataFrame:
    """One summary per burst of a sensor's readings, as an idle timer of ``gap`` seconds would end them.

    Each reading pushes the timer ahead, and it fires if the next reading is at least ``gap`` later or the input ends.
    ``fire_ts`` is null for a timer still pending at the end.  Bursts of any length are summed up by partial
    aggregation.  ``riverbed.streaming.bursts`` is the same as stateful code over a stream.
    """
    horizon = readings(spark, folder).agg(F.max("ts_sec")).first()[0]
    r = keyed(spark, folder).select("reading_id", "sensor_id", "ts_sec", "temperature")
    p = with_previous(r, KEY, ORDER, _chunk(spark, folder), ["ts_sec"], name="_next", following=True)
    ends = F.col("_next").isNull() | (F.col("_next.ts_sec") - F.col("ts_sec") >= gap)
    bursts = segments(p, KEY, ORDER, _chunk(spark, folder), ends).groupBy("sensor_id", "segment").agg(
        F.min("ts_sec").alias("burst_start_ts"), F.max("ts_sec").alias("last_ts"), F.count("*").alias("readings"),
        F.max("temperature").alias("max_temperature"))
    fire = F.col("last_ts") + gap
    return bursts.select("sensor_id", "burst_start_ts", "last_ts", F.when(fire <= horizon, fire).alias("fire_ts"),
                         "readings", "max_temperature")


# --- event sequences --------------------------------------------------------------------

def hot_readings(spark: SparkSession, folder: str) -> DataFrame:
    r = keyed(spark, folder)
    return r.where(F.col("temperature") >= HOT_AT_LEAST).select("sensor_id", "reading_id", "ts_sec")


def ordered_pairs(hot: DataFrame, within: int) -> DataFrame:
    """Pairs (x, y) of one sensor's rows, x before y, with y.ts - x.ts < ``within``.

    ``x`` is copied into its own time bucket and the next one (buckets are
    ``within`` wide), so the self-join is an equi-join on (sensor, bucket)
    and never compares rows further apart than two buckets.
    """
    bucket = F.floor(F.col("ts_sec") / within).cast("long")
    x = (hot.withColumn("_b", F.explode(F.array(bucket, bucket + 1)))
            .select(F.col("sensor_id").alias("_s"), "_b", F.col("reading_id").alias("x_id"),
                    F.col("ts_sec").alias("x_ts")))
    y = hot.select("sensor_id", F.floor(F.col("ts_sec") / within).cast("long").alias("_yb"),
                   F.col("reading_id").alias("y_id"), F.col("ts_sec").alias("y_ts"))
    cond = ((x["_s"] == y["sensor_id"]) & (x["_b"] == y["_yb"])
            & ((x["x_ts"] < y["y_ts"]) | ((x["x_ts"] == y["y_ts"]) & (x["x_id"] < y["y_id"])))
            & (y["y_ts"] - x["x_ts"] < within))
    return x.join(y, cond).select("sensor_id", "x_id", "x_ts", "y_id", "y_ts")


def sensor_heat_sequences(spark: SparkSession, folder: str, within: int = HEAT_WITHIN_SECONDS) -> DataFrame:
    """Every ordered triple of hot readings of a sensor spanning less than ``within`` seconds.

    Pairs (a, b) and (b, c) are joined on the shared middle reading; the
    result is as large as the number of matches, which is the output asked for.
    """
    pairs = ordered_pairs(hot_readings(spark, folder), within)
    ab = pairs.select("sensor_id", F.col("x_id").alias("a_id"), F.col("x_ts").alias("a_ts"), F.col("y_id").alias("b_id"))
    bc = pairs.select(F.col("x_id").alias("b2"), F.col("y_id").alias("c_id"), F.col("y_ts").alias("c_ts"))
    t = ab.join(bc, ab["b_id"] == bc["b2"]).where(F.col("c_ts") - F.col("a_ts") < within)
    return t.select("sensor_id", F.col("a_id").alias("first_id"), F.col("b_id").alias("second_id"),
                    F.col("c_id").alias("third_id"), F.col("c_ts").alias("third_ts"))


_HOT_SQL = f"""
WITH h AS (SELECT {_SENSOR} AS sensor_id, reading_id, ts_sec FROM sensor_readings WHERE temperature >= 40)
"""

SENSOR_HEAT_SEQUENCES_SQL = _HOT_SQL + """
SELECT a.sensor_id, a.reading_id AS first_id, b.reading_id AS second_id, c.reading_id AS third_id,
       c.ts_sec AS third_ts
FROM h a JOIN h b ON a.sensor_id = b.sensor_id AND (a.ts_sec, a.reading_id) < (b.ts_sec, b.reading_id)
JOIN h c ON b.sensor_id = c.sensor_id AND (b.ts_sec, b.reading_id) < (c.ts_sec, c.reading_id)
WHERE c.ts_sec - a.ts_sec < 180
"""


def sensor_heat_runs(spark: SparkSession, folder: str, lengths=(3, 4), within: int = HEAT_WITHIN_SECONDS) -> DataFrame:
    """From each hot reading, the runs of ``lengths`` successive hot readings spanning less than ``within``."""
    hot = hot_readings(spark, folder)
    numbered = running(hot, KEY, ORDER, _chunk(spark, folder), {"_h": ("count", F.lit(1))})
    starts = numbered.select("sensor_id", F.col("_h").alias("_i"), F.col("reading_id").alias("start_id"),
                             F.col("ts_sec").alias("_ts0"))
    starts = starts.withColumn("run_length", F.explode(F.array(*[F.lit(int(n)).cast("int") for n in lengths])))
    ends = numbered.select(F.col("sensor_id").alias("_s"), F.col("_h").alias("_j"),
                           F.col("reading_id").alias("end_id"), F.col("ts_sec").alias("_ts1"))
    cond = ((starts["sensor_id"] == ends["_s"]) & (ends["_j"] == starts["_i"] + starts["run_length"] - 1))
    out = starts.join(ends, cond).where(F.col("_ts1") - F.col("_ts0") < within)
    return out.select("sensor_id", "start_id", "end_id", "run_length")


SENSOR_HEAT_RUNS_SQL = _HOT_SQL + """
, n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_sec, reading_id) AS i FROM h)
SELECT a.sensor_id, a.reading_id AS start_id, b.reading_id AS end_id, CAST(l AS INTEGER) AS run_length
FROM n a, (VALUES (3), (4)) AS ls(l), n b
WHERE a.sensor_id = b.sensor_id AND b.i = a.i + l - 1 AND b.ts_sec - a.ts_sec < 180
"""


# --- silence --------------------------------------------------------------------

def sensor_silence_alert(spark: SparkSession, folder: str, within: int = SILENCE_SECONDS) -> DataFrame:
    """One alert per silence: the deadline ``within`` seconds after a reading passes without another.

    The table ends at its greatest time, so a deadline beyond that has not passed yet.  The streaming form,
    which alerts while a sensor is still silent, is ``riverbed.streaming.alerts.silence_alerts``.
    """
    r = keyed(spark, folder, with_temperature=False).select("sensor_id", *ORDER)
    end = r.agg(F.max("ts_sec")).first()[0]
    nxt = with_previous(r, KEY, ORDER, _chunk(spark, folder), ["ts_sec"], "_next", following=True)
    deadline = F.col("ts_sec") + within
    return (nxt.where(deadline <= F.coalesce(F.col("_next.ts_sec"), F.lit(end)))
               .select("sensor_id", F.col("reading_id").alias("last_reading_id"), deadline.alias("alert_ts")))


SENSOR_SILENCE_ALERT_SQL = f"""
WITH r AS (SELECT {_SENSOR} AS sensor_id, ts_sec, reading_id FROM sensor_readings),
n AS (SELECT *, lead(ts_sec) OVER (PARTITION BY sensor_id ORDER BY ts_sec, reading_id) AS next_ts FROM r)
SELECT sensor_id, reading_id AS last_reading_id, ts_sec + 60 AS alert_ts FROM n
WHERE ts_sec + 60 <= COALESCE(next_ts, (SELECT max(ts_sec) FROM r))
"""
