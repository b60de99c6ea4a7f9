"""Campaign activity jobs: reach, counts, enrichment, dictionary changes, sessions.

Every job reads ``activity_events`` (campaign events delivered by a message
queue) and, where named, ``activity_catalog``, ``activity_dict_log``,
``ip_blocks`` or ``user_logins`` from one folder.  Rows sharing an
``event_id`` are one delivery repeated; jobs that count events drop the
copies with one shuffle on ``event_id``.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables
as views, and serves as the test oracle for the job beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.ipv4 import parse_blocks
from riverbed.functions.text import clean_name
from riverbed.operators.aggregate import (activity_counts, approx_users, distinct_rows, distinct_users,
                                          keep_keys)
from riverbed.operators.joins import asof_lookup, changelog_intervals, ip_ranges, locate_ip, lookup
from riverbed.operators.running import balanced_chunk, running
from riverbed.operators.windows import gap_sessions, late_rows, slide, tumble, watermark_drops
from riverbed.sources.messages import cdc_rows, element_fields
from riverbed.sources.topics import read_log
from riverbed.tables import read_table

# DuckDB expressions shared by the oracles below.
_WS = r"'^[ \t\n\r\f\x0B\x{3000}]+|[ \t\n\r\f\x0B\x{3000}]+$'"
_CLEAN_PROVINCE = f"NULLIF(regexp_replace(province, {_WS}, '', 'g'), '')"


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered events, read with their declared schema."""
    return read_table(spark, folder, "activity_events")


def _chunk(spark: SparkSession, folder: str, col: str):
    """Chunks of ``col`` cut at quantiles of the raw event table."""
    return balanced_chunk(events(spark, folder).select(col), [], col)


def distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_rows(events(spark, folder), "event_id")


# --- reach -----------------------------------------------------------------

def activity_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Events and exact distinct users per (activity, event type).

    Copies of a delivery are identical rows, so each event_id belongs to one
    (activity, type, user) group and is counted once there.
    """
    ev = keep_keys(events(spark, folder), ["aid", "event_type"]).select("aid", "event_type", "uid", "event_id")
    return distinct_users(ev, ["aid", "event_type"], "uid", event_id="event_id")


ACTIVITY_REACH_SQL = """
SELECT aid, event_type, count(DISTINCT event_id) AS events, count(DISTINCT uid) AS users
FROM activity_events WHERE aid IS NOT NULL AND event_type IS NOT NULL
GROUP BY aid, event_type
"""


def activity_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Events and an HLL estimate of distinct users per (activity, event type), fixed memory per group."""
    ev = keep_keys(distinct_events(spark, folder), ["aid", "event_type", "uid"])
    return approx_users(ev, ["aid", "event_type"], "uid")


def activity_reach_running(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users so far per (activity, event type), for every event in delivery order.

    A user's first event in a group is found by a partially aggregated
    ``min(event_id)``; flags are joined back on the unique ``event_id`` and
    summed by a chunked running total, so a hot activity is never one task.
    """
    ev = keep_keys(distinct_events(spark, folder), ["aid", "event_type"]).select("event_id", "aid", "event_type", "uid")
    firsts = (ev.where(F.col("uid").isNotNull()).groupBy("aid", "event_type", "uid")
                .agg(F.min("event_id").alias("event_id")).select("event_id", F.lit(1).alias("_new")))
    flagged = ev.join(firsts, "event_id", "left").withColumn("_new", F.coalesce("_new", F.lit(0)))
    out = running(flagged, ["aid", "event_type"], ["event_id"], _chunk(spark, folder, "event_id"),
                  {"users_so_far": ("sum", F.col("_new"))})
    return out.select("event_id", "aid", "event_type", F.col("users_so_far").cast("long").alias("users_so_far"))


ACTIVITY_REACH_RUNNING_SQL = """
WITH d AS (SELECT DISTINCT event_id, aid, event_type, uid FROM activity_events
           WHERE aid IS NOT NULL AND event_type IS NOT NULL),
f AS (SELECT min(event_id) AS event_id FROM d WHERE uid IS NOT NULL GROUP BY aid, event_type, uid)
SELECT d.event_id, d.aid, d.event_type,
       sum(CASE WHEN f.event_id IS NULL THEN 0 ELSE 1 END)
         OVER (PARTITION BY d.aid, d.event_type ORDER BY d.event_id ROWS UNBOUNDED PRECEDING) AS users_so_far
FROM d LEFT JOIN f ON d.event_id = f.event_id
"""


# --- counts ------------------------------------------------------------------

def counted_events(spark: SparkSession, folder: str) -> DataFrame:
    ev = keep_keys(distinct_events(spark, folder), ["aid", "event_type"])
    return ev.withColumn("province", clean_name("province"))


def activity_counts_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per (activity, type) and per (activity, type, trimmed province).

    Copies of a delivery are identical rows, so distinct event ids are
    counted inside the one aggregation instead of de-duplicating first.
    """
    ev = keep_keys(events(spark, folder), ["aid", "event_type"]).select(
        "event_id", "aid", "event_type", clean_name("province").alias("province"))
    return activity_counts(ev, ["aid", "event_type"], "province", event_id="event_id")


ACTIVITY_COUNTS_BY_LEVEL_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, aid, event_type, {_CLEAN_PROVINCE} AS province FROM activity_events
           WHERE aid IS NOT NULL AND event_type IS NOT NULL)
SELECT 'activity' AS level, aid, event_type, CAST(NULL AS VARCHAR) AS province, count(*) AS counts
FROM e GROUP BY aid, event_type
UNION ALL
SELECT 'province' AS level, aid, event_type, province, count(*) AS counts
FROM e WHERE province IS NOT NULL GROUP BY aid, event_type, province
"""


def activity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Event totals per (activity, event type), the rows an upserting sink keeps.

    Copies of a delivery share their event id, so distinct ids are counted.
    """
    ev = keep_keys(events(spark, folder), ["aid", "event_type"])
    return ev.groupBy("aid", "event_type").agg(F.count_distinct("event_id").cast("long").alias("counts"))


ACTIVITY_TOTALS_SQL = """
SELECT aid, event_type, count(DISTINCT event_id) AS counts FROM activity_events
WHERE aid IS NOT NULL AND event_type IS NOT NULL GROUP BY aid, event_type
"""


def activity_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per (activity, event type, UTC day of the event time), distinct event ids counted once."""
    ev = keep_keys(events(spark, folder), ["aid", "event_type"])
    return (ev.withColumn("day", F.to_date("event_time"))
              .groupBy("aid", "event_type", "day").agg(F.count_distinct("event_id").cast("long").alias("counts")))


ACTIVITY_DAILY_COUNTS_SQL = """
SELECT aid, event_type, CAST(timezone('UTC', event_time) AS DATE) AS day, count(DISTINCT event_id) AS counts
FROM activity_events WHERE aid IS NOT NULL AND event_type IS NOT NULL
GROUP BY aid, event_type, CAST(timezone('UTC', event_time) AS DATE)
"""


# --- enrichment --------------------------------------------------------------

def activity_enrich_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event with its activity name from the catalog.

    Among catalog rows sharing an ``a_id`` the latest ``last_update`` wins,
    then the larger ``id``; a missing ``last_update`` ranks lowest.
    """
    ev = distinct_events(spark, folder).select("event_id", "uid", "aid", "event_time", "event_type")
    cat = read_table(spark, folder, "activity_catalog")
    cat = cat.withColumn("_known", F.col("last_update").isNotNull())
    named = lookup(ev, cat, "aid", "a_id", ["name"], ["_known", "last_update", "id"])
    return named.withColumnRenamed("name", "activity_name")


ACTIVITY_ENRICH_NAMES_SQL = """
WITH ev AS (SELECT DISTINCT event_id, uid, aid, event_time, event_type FROM activity_events),
dim AS (SELECT a_id, name FROM (
    SELECT a_id, name, row_number() OVER (PARTITION BY a_id ORDER BY last_update DESC NULLS LAST, id DESC) AS rn
    FROM activity_catalog) WHERE rn = 1)
SELECT ev.event_id, ev.uid, ev.aid, ev.event_time, ev.event_type, dim.name AS activity_name
FROM ev LEFT JOIN dim ON ev.aid = dim.a_id
"""


def activity_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Users per activity who were shown it, those who then clicked, and those who then joined.

    A user's first shown event leaves the most room for a click, and the first click after it for a
    joining, so one earliest and one latest time per step and user decide: a click counts at or after the
    first shown event, a joining at or after the first such click.
    """
    steps = (events(spark, folder).where("uid is not null and aid is not null and event_time is not null")
             .where(F.col("event_type").isin(1, 2, 3)).select("aid", "uid", "event_type", "event_time"))
    at = {n: F.when(F.col("event_type") == n, F.col("event_time")) for n in (1, 2, 3)}
    ends = steps.groupBy("aid", "uid").agg(F.min(at[1]).alias("shown_at"), F.max(at[3]).alias("joined_at"))
    clicks = steps.where("event_type = 2").join(ends, ["aid", "uid"]).where("event_time >= shown_at")
    clicked = clicks.groupBy("aid", "uid").agg(F.min("event_time").alias("clicked_at"), F.min("joined_at").alias("last_joined"))
    reached = (ends.where("shown_at is not null").groupBy("aid").agg(F.count("*").alias("shown")))
    later = clicked.groupBy("aid").agg(F.count("*").alias("clicked"), F.count_if(F.col("last_joined") >= F.col("clicked_at")).alias("joined"))
    cat = read_table(spark, folder, "activity_catalog").withColumn("_known", F.col("last_update").isNotNull())
    named = lookup(reached.join(later, "aid", "left"), cat, "aid", "a_id", ["name"], ["_known", "last_update", "id"])
    return named.select("aid", F.col("name").alias("activity_name"), "shown", F.coalesce("clicked", F.lit(0)).alias("clicked"),
                        F.coalesce("joined", F.lit(0)).alias("joined"))


ACTIVITY_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT aid, uid, event_type, event_time FROM activity_events WHERE aid IS NOT NULL AND uid IS NOT NULL),
c AS (SELECT DISTINCT b.aid, b.uid, b.event_time FROM e a JOIN e b ON a.aid = b.aid AND a.uid = b.uid
      AND a.event_type = 1 AND b.event_type = 2 AND b.event_time >= a.event_time),
j AS (SELECT DISTINCT c.aid, c.uid FROM c JOIN e ON e.aid = c.aid AND e.uid = c.uid
      AND e.event_type = 3 AND e.event_time >= c.event_time),
dim AS (SELECT a_id, name FROM (
    SELECT a_id, name, row_number() OVER (PARTITION BY a_id ORDER BY last_update DESC NULLS LAST, id DESC) AS rn
    FROM activity_catalog) WHERE rn = 1)
SELECT s.aid, dim.name AS activity_name, shown, (SELECT count(DISTINCT uid) FROM c WHERE c.aid = s.aid) AS clicked,
       (SELECT count(*) FROM j WHERE j.aid = s.aid) AS joined
FROM (SELECT aid, count(DISTINCT uid) AS shown FROM e WHERE event_type = 1 AND event_time IS NOT NULL GROUP BY aid) s
LEFT JOIN dim ON s.aid = dim.a_id
"""


# --- dictionary change feed --------------------------------------------------

def dict_changes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(change rows, rejected messages) of the activity dictionary feed."""
    log = read_table(spark, folder, "activity_dict_log")
    rows, rejects = cdc_rows(log, ["change_id", "change_time"])
    typed = element_fields(rows, {"id": ("id", "string"), "name": ("name", "string")},
                           keep=["change_id", "change_time", "op", F.col("pos").cast("int").alias("pos")])
    return typed, rejects


def activity_dict_cdc_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One typed change row per data element of valid INSERT, UPDATE and DELETE messages."""
    return dict_changes(spark, folder)[0]


ACTIVITY_DICT_CDC_ROWS_SQL = """
WITH m AS (SELECT change_id, change_time, CASE WHEN json_valid(message) THEN CAST(message AS JSON) END AS j
           FROM activity_dict_log),
v AS (SELECT * FROM m WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.type') = 'VARCHAR'
      AND json_type(j, '$.data') = 'ARRAY' AND (j->>'$.type') IN ('INSERT', 'UPDATE', 'DELETE')),
x AS (SELECT change_id, change_time, j->>'$.type' AS op, j,
             unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS i FROM v)
SELECT change_id, change_time, op, CAST(i AS INTEGER) AS pos,
       json_extract_string(json_extract(j, '$.data[' || i || ']'), '$.id') AS id,
       json_extract_string(json_extract(j, '$.data[' || i || ']'), '$.name') AS name
FROM x
"""


def activity_dict_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event labelled with the dictionary name as it stood at its arrival.

    The change feed becomes validity intervals per id; events find theirs by
    an equi-join on (id, day bucket) plus a range filter.
    """
    changes, _ = dict_changes(spark, folder)
    intervals = changelog_intervals(changes, "id", "change_time", ["change_id", "pos"], "op", "name")
    ev = distinct_events(spark, folder).select("event_id", "aid", "arrival_time")
    return asof_lookup(ev, "aid", "arrival_time", intervals, "activity_name")


ACTIVITY_DICT_ASOF_JOIN_SQL = f"""
WITH ch AS ({ACTIVITY_DICT_CDC_ROWS_SQL}),
last AS (SELECT id, change_time, op, name FROM (
    SELECT *, row_number() OVER (PARTITION BY id, change_time ORDER BY change_id DESC, pos DESC) AS rn
    FROM ch WHERE id IS NOT NULL) WHERE rn = 1),
ev AS (SELECT DISTINCT event_id, aid, arrival_time FROM activity_events)
SELECT ev.event_id, ev.aid, ev.arrival_time,
       CASE WHEN l.op = 'DELETE' THEN NULL ELSE l.name END AS activity_name
FROM ev ASOF LEFT JOIN last l ON ev.aid = l.id AND ev.arrival_time >= l.change_time
"""


# --- IP location -------------------------------------------------------------

def block_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return ip_ranges(parse_blocks(read_table(spark, folder, "ip_blocks")))


def activity_province_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users per (activity, type, province located from the event's IP)."""
    ev = keep_keys(events(spark, folder), ["aid", "event_type"]).select("event_id", "uid", "aid", "event_type", "ip")
    ranges = block_ranges(spark, folder).withColumnRenamed("province", "ip_province")
    located = locate_ip(ev, "ip", ranges, cols=("ip_province",))
    return distinct_users(located, ["aid", "event_type", "ip_province"], "uid", event_id="event_id")


_IP_NUM_SQL = r"""
CASE WHEN regexp_full_match(t, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
      AND CAST(split_part(t, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(t, '.', 2) AS BIGINT) <= 255
      AND CAST(split_part(t, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(t, '.', 4) AS BIGINT) <= 255
     THEN CAST(split_part(t, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(t, '.', 2) AS BIGINT) * 65536
        + CAST(split_part(t, '.', 3) AS BIGINT) * 256 + CAST(split_part(t, '.', 4) AS BIGINT) END
"""

BLOCKS_SQL = """
SELECT TRY_CAST(NULLIF(split_part(line, '|', 3), '') AS BIGINT) AS lo,
       TRY_CAST(NULLIF(split_part(line, '|', 4), '') AS BIGINT) AS hi,
       NULLIF(split_part(line, '|', 7), '') AS province, NULLIF(split_part(line, '|', 8), '') AS city
FROM ip_blocks
"""

ACTIVITY_PROVINCE_BY_IP_SQL = f"""
WITH b AS ({BLOCKS_SQL}),
e0 AS (SELECT DISTINCT event_id, uid, aid, event_type, regexp_replace(ip, {_WS}, '', 'g') AS t
       FROM activity_events WHERE aid IS NOT NULL AND event_type IS NOT NULL),
e AS (SELECT *, {_IP_NUM_SQL} AS ip_num FROM e0)
SELECT e.aid, e.event_type, b.province AS ip_province, count(*) AS events, count(DISTINCT e.uid) AS users
FROM e LEFT JOIN b ON e.ip_num BETWEEN b.lo AND b.hi
GROUP BY e.aid, e.event_type, b.province
"""


# --- sessions, lateness, watermarks -------------------------------------------

def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time sessions per user, closed by 30 minutes or more of silence."""
    ev = distinct_events(spark, folder).where(F.col("uid").isNotNull() & F.col("event_time").isNotNull())
    return gap_sessions(ev, ["uid"], "event_time", ["event_time", "event_id"], 1800,
                        _chunk(spark, folder, "event_time")).select("uid", "session_start", "session_end", "events")


USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, uid, event_time FROM activity_events
           WHERE uid IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY uid ORDER BY event_time, event_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY uid ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT uid, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events
FROM n GROUP BY uid, sn
"""


def events_late_split(spark: SparkSession, folder: str) -> DataFrame:
    """Events more than 60 s older than the highest earlier event time of their activity."""
    ev = distinct_events(spark, folder).where(F.col("aid").isNotNull()).select("event_id", "aid", "event_time")
    late = late_rows(ev, ["aid"], ["event_id"], _chunk(spark, folder, "event_id"), "event_time", 60)
    return late.select("event_id", "aid", "event_time", "max_earlier_time")


EVENTS_LATE_SPLIT_SQL = """
WITH e AS (SELECT DISTINCT event_id, aid, event_time FROM activity_events WHERE aid IS NOT NULL),
m AS (SELECT *, max(event_time) OVER (PARTITION BY aid ORDER BY event_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_time FROM e)
SELECT event_id, aid, event_time, max_earlier_time FROM m
WHERE event_time < max_earlier_time - INTERVAL 60 SECOND
"""


def events_watermark_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-minute event counts with 60 s allowed disorder: kept and dropped per window."""
    ev = distinct_events(spark, folder).select("event_id", "event_time")
    tagged = watermark_drops(ev, ["event_id"], _chunk(spark, folder, "event_id"), "event_time", 600, 60)
    out = (tagged.where(F.col("event_time").isNotNull()).groupBy("window_start", "window_end")
                 .agg(F.count_if(~F.col("dropped")).cast("long").alias("events"),
                      F.count_if(F.col("dropped")).cast("long").alias("dropped")))
    return out.where(F.col("events") > 0)


EVENTS_WATERMARK_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_time FROM activity_events),
m AS (SELECT *, max(event_time) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
      FROM e),
w AS (SELECT to_timestamp((epoch_us(event_time) // 600000000) * 600) AS ws, mx FROM m WHERE event_time IS NOT NULL),
t AS (SELECT ws, COALESCE(ws + INTERVAL 10 MINUTE <= mx - INTERVAL 60 SECOND, false) AS dropped FROM w)
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end,
       count(*) FILTER (WHERE NOT dropped) AS events, count(*) FILTER (WHERE dropped) AS dropped
FROM t GROUP BY ws HAVING count(*) FILTER (WHERE NOT dropped) > 0
"""


def events_arrival_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Event counts per activity in windows of arrival time: 1 h tumbling, 2 h every 1 h, 10 min sessions.

    ``arrival_time`` is the stamp the queue put on each delivery, so these are
    processing-time windows that still give repeatable results.
    """
    ev = distinct_events(spark, folder).where(F.col("aid").isNotNull()).select("event_id", "aid", "arrival_time")
    n = {"events": F.count(F.lit(1)).cast("long")}
    tumbling = tumble(ev, ["aid"], "arrival_time", "1 hour", n).withColumn("kind", F.lit("tumbling"))
    sliding = slide(ev, ["aid"], "arrival_time", "2 hours", "1 hour", n).withColumn("kind", F.lit("sliding"))
    sessions = (gap_sessions(ev, ["aid"], "arrival_time", ["arrival_time", "event_id"], 600,
                             _chunk(spark, folder, "arrival_time"))
                .select("aid", F.col("session_start").alias("window_start"),
                        F.col("session_end").alias("window_end"), "events")
                .withColumn("kind", F.lit("session")))
    cols = ["kind", "aid", "window_start", "window_end", "events"]
    return tumbling.select(cols).unionByName(sliding.select(cols)).unionByName(sessions.select(cols))


EVENTS_ARRIVAL_WINDOWS_SQL = """
WITH e AS (SELECT DISTINCT event_id, aid, arrival_time FROM activity_events WHERE aid IS NOT NULL),
t AS (SELECT 'tumbling' AS kind, aid, to_timestamp((epoch_us(arrival_time) // 3600000000) * 3600) AS window_start
      FROM e),
s AS (SELECT 'sliding' AS kind, aid, to_timestamp((epoch_us(arrival_time) // 3600000000 - k) * 3600) AS window_start
      FROM e, (VALUES (0), (1)) AS ks(k)),
g AS (SELECT *, CASE WHEN lag(arrival_time) OVER w IS NULL
                       OR arrival_time - lag(arrival_time) OVER w >= INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS st
      FROM e WINDOW w AS (PARTITION BY aid ORDER BY arrival_time, event_id)),
n AS (SELECT *, sum(st) OVER (PARTITION BY aid ORDER BY arrival_time, event_id ROWS UNBOUNDED PRECEDING) AS sn
      FROM g)
SELECT kind, aid, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS events
FROM t GROUP BY kind, aid, window_start
UNION ALL
SELECT kind, aid, window_start, window_start + INTERVAL 2 HOUR AS window_end, count(*) AS events
FROM s GROUP BY kind, aid, window_start
UNION ALL
SELECT 'session' AS kind, aid, min(arrival_time) AS window_start,
       max(arrival_time) + INTERVAL 10 MINUTE AS window_end, count(*) AS events
FROM n GROUP BY aid, sn
"""


# --- projections, filters, unions, reads ---------------------------------------

def events_project(spark: SparkSession, folder: str) -> DataFrame:
    """The report columns of every delivered row, with the UTC day and a trimmed province."""
    ev = events(spark, folder)
    return ev.select("event_id", "uid", "aid", F.to_date("event_time").alias("day"), "event_type",
                     clean_name("province").alias("province"))


EVENTS_PROJECT_SQL = f"""
SELECT event_id, uid, aid, CAST(timezone('UTC', event_time) AS DATE) AS day, event_type,
       {_CLEAN_PROVINCE} AS province
FROM activity_events
"""


def events_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Click events (type 2) of users whose id starts with ``u0000``, every delivery kept."""
    ev = events(spark, folder)
    return ev.where((F.col("event_type") == 2) & F.col("uid").startswith("u0000"))


EVENTS_FILTER_SQL = """
SELECT * FROM activity_events WHERE event_type = 2 AND starts_with(uid, 'u0000')
"""


def ip_sightings_union(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of IP sightings from logins and from campaign events, tagged by source."""
    logins = read_table(spark, folder, "user_logins").select(
        F.lit("login").alias("source"), F.col("login_id").alias("ref_id"), "ip",
        F.col("login_time").alias("seen_at"))
    evs = events(spark, folder).select(
        F.lit("event").alias("source"), F.col("event_id").alias("ref_id"), "ip",
        F.col("event_time").alias("seen_at"))
    return logins.unionByName(evs)


IP_SIGHTINGS_UNION_SQL = """
SELECT 'login' AS source, login_id AS ref_id, ip, login_time AS seen_at FROM user_logins
UNION ALL
SELECT 'event' AS source, event_id AS ref_id, ip, event_time AS seen_at FROM activity_events
"""


def queue_read_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored message of the event queue from the earliest offset, typed by the declared schema."""
    return read_log(events(spark, folder), "event_id", start="earliest")


QUEUE_READ_EARLIEST_SQL = "SELECT * FROM activity_events"
