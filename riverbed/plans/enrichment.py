"""Rows enriched by remote services: provinces of places, names of activities and scores of texts.

The replies of a service are a table with one row per request that was sent (``ask_missing`` in
``riverbed.operators.remote`` writes such tables).  Each distinct value is asked for once, however many rows hold
it.  The latest good reply counts; error statuses, truncated bodies and missing replies give null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.remote import latest_answers
from riverbed.plans.activity import distinct_events
from riverbed.sources.messages import kind, typed_field
from riverbed.tables import read_table

# Places are asked for by the cells of a grid with this many cells per degree.
CELLS_PER_DEGREE = 2


def cell(degrees: str) -> Column:
    """The number of the grid cell that holds a coordinate."""
    return F.floor(F.col(degrees) * CELLS_PER_DEGREE)


def text_answer(path: str) -> Column:
    return typed_field(F.col("reply"), path, "string", ["STRING"])


def number_answer(path: str) -> Column:
    is_number = kind(F.col("reply"), path).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get("reply", path, "double"))


def activity_geo_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event with the province that a reverse-geocoding service names for its place."""
    places = latest_answers(read_table(spark, folder, "geocode_replies"), {"_x": cell("lon"), "_y": cell("lat")}, "reply_id",
                            {"geo_province": text_answer("$.regeocode.addressComponent.province")})
    events = distinct_events(spark, folder).select("event_id", "uid", "aid", "lon", "lat", cell("lon").alias("_x"),
                                                   cell("lat").alias("_y"))
    return events.join(places, ["_x", "_y"], "left").drop("_x", "_y")


def activity_remote_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event with the name that a remote document store holds for its activity."""
    names = latest_answers(read_table(spark, folder, "name_replies"), {"aid": F.col("a_id")}, "reply_id",
                           {"activity_name": text_answer("$._source.name")})
    events = distinct_events(spark, folder).select("event_id", "uid", "aid", "event_time")
    return events.join(names, "aid", "left").select(*events.columns, "activity_name")


def text_scoring_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Each text line with the score that a scoring service gives its text."""
    scores = latest_answers(read_table(spark, folder, "score_replies"), {"line": F.col("request")}, "reply_id",
                            {"score": number_answer("$.score")})
    return read_table(spark, folder, "text_shards").join(scores, "line", "left").select("line_id", "line", "score")


def _answers_sql(table: str, request: str, path: str, kinds: str) -> str:
    return f"""
good AS (SELECT *, CAST(body AS JSON) AS j FROM {table} WHERE status = 200 AND json_valid(body)),
answers AS (SELECT {request}, CASE WHEN json_type(j, '{path}') IN ({kinds}) THEN json_extract_string(j, '{path}') END AS answer
            FROM good QUALIFY row_number() OVER (PARTITION BY {request} ORDER BY reply_id DESC) = 1)
"""


ACTIVITY_GEO_ENRICH_SQL = f"""
WITH {_answers_sql("geocode_replies", "lon, lat", "$.regeocode.addressComponent.province", "'VARCHAR'")},
e AS (SELECT DISTINCT event_id, uid, aid, lon, lat FROM activity_events)
SELECT event_id, uid, aid, e.lon, e.lat, answer AS geo_province
FROM e LEFT JOIN answers a ON floor(e.lon * 2) / 2 = a.lon AND floor(e.lat * 2) / 2 = a.lat
"""

ACTIVITY_REMOTE_NAME_LOOKUP_SQL = f"""
WITH {_answers_sql("name_replies", "a_id", "$._source.name", "'VARCHAR'")},
e AS (SELECT DISTINCT event_id, uid, aid, event_time FROM activity_events)
SELECT event_id, uid, aid, event_time, answer AS activity_name FROM e LEFT JOIN answers ON aid = a_id
"""

TEXT_SCORING_ENRICH_SQL = f"""
WITH {_answers_sql("score_replies", "request", "$.score", "'DOUBLE', 'BIGINT', 'UBIGINT'")}
SELECT line_id, line, CAST(answer AS DOUBLE) AS score FROM text_shards LEFT JOIN answers ON line = request
"""
