"""Login jobs: IP change flags, new-IP pairs within a time bound, and IP location.

``user_logins`` rows are keyed by ``username`` with surrounding white space
removed and ordered by ``(login_time, login_id)``; the IP is trimmed and an
empty value means no IP.  Previous-login lookups are chunked by time ranges sized from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.iplookup import register_ip_lookup
from riverbed.functions.ipv4 import parse_blocks
from riverbed.functions.text import clean_name, strip_ws
from riverbed.operators.running import balanced_chunk, with_previous
from riverbed.plans.activity import _IP_NUM_SQL, _WS, BLOCKS_SQL
from riverbed.tables import read_table

KEY = ["username"]
ORDER = ["login_time", "login_id"]
NEW_IP_WITHIN_SECONDS = 120


def logins(spark: SparkSession, folder: str) -> DataFrame:
    """Logins with trimmed user names (null names left out) and normalised IPs."""
    raw = read_table(spark, folder, "user_logins")
    return (raw.where(F.col("username").isNotNull())
               .withColumn("username", strip_ws("username"))
               .withColumn("ip", clean_name("ip")))


def with_previous_login(spark: SparkSession, folder: str) -> DataFrame:
    df = logins(spark, folder)
    raw = read_table(spark, folder, "user_logins").select("login_time")
    return with_previous(df, KEY, ORDER, balanced_chunk(raw, [], "login_time"),
                         ["login_id", "login_time", "ip"], name="_prev")


def login_ip_change_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every login, flagged when its IP differs from the user's previous login (no time bound)."""
    p = with_previous_login(spark, folder)
    changed = F.col("_prev").isNotNull() & ~F.col("ip").eqNullSafe(F.col("_prev.ip"))
    return p.select("login_id", "username", "ip", F.col("_prev.ip").alias("previous_ip"), changed.alias("changed"))


_NORMAL_SQL = f"""
WITH l AS (SELECT login_id, regexp_replace(username, {_WS}, '', 'g') AS username,
                  NULLIF(regexp_replace(ip, {_WS}, '', 'g'), '') AS ip, login_time
           FROM user_logins WHERE username IS NOT NULL),
p AS (SELECT *, lag(ip) OVER w AS previous_ip, lag(login_id) OVER w AS previous_login_id,
             lag(login_time) OVER w AS previous_time, row_number() OVER w AS n
      FROM l WINDOW w AS (PARTITION BY username ORDER BY login_time, login_id))
"""

LOGIN_IP_CHANGE_FLAG_SQL = _NORMAL_SQL + """
SELECT login_id, username, ip, previous_ip, n > 1 AND ip IS DISTINCT FROM previous_ip AS changed FROM p
"""


def login_ip_change_within(spark: SparkSession, folder: str, within: int = NEW_IP_WITHIN_SECONDS) -> DataFrame:
    """The second login of each adjacent pair with a new IP less than ``within`` seconds apart."""
    p = with_previous_login(spark, folder)
    gap = F.unix_micros("login_time") - F.unix_micros(F.col("_prev.login_time"))
    hit = (F.col("_prev").isNotNull() & ~F.col("ip").eqNullSafe(F.col("_prev.ip")) & (gap < within * 1_000_000))
    return p.where(hit).select("login_id", "username", "ip", F.col("_prev.ip").alias("previous_ip"),
                               F.col("_prev.login_id").alias("previous_login_id"), "login_time")


LOGIN_IP_CHANGE_WITHIN_SQL = _NORMAL_SQL + """
SELECT login_id, username, ip, previous_ip, previous_login_id, login_time FROM p
WHERE n > 1 AND ip IS DISTINCT FROM previous_ip AND epoch_us(login_time) - epoch_us(previous_time) < 120000000
"""


def login_ip_locate(spark: SparkSession, folder: str) -> DataFrame:
    """Province and city of each login's IP, through the SQL functions ``ip_number`` and ``ip_locate``."""
    register_ip_lookup(spark, parse_blocks(read_table(spark, folder, "ip_blocks")))
    return spark.sql("""
        SELECT login_id, ip, ip_num, province, city
        FROM (SELECT login_id, ip, ip_number(ip) AS ip_num FROM {logins}) LEFT JOIN LATERAL ip_locate(ip_num)
    """, logins=read_table(spark, folder, "user_logins"))


LOGIN_IP_LOCATE_SQL = f"""
WITH b AS ({BLOCKS_SQL}),
e0 AS (SELECT login_id, ip, regexp_replace(ip, {_WS}, '', 'g') AS t FROM user_logins),
e AS (SELECT *, {_IP_NUM_SQL} AS ip_num FROM e0)
SELECT e.login_id, e.ip, e.ip_num, b.province, b.city
FROM e LEFT JOIN b ON e.ip_num BETWEEN b.lo AND b.hi
"""
