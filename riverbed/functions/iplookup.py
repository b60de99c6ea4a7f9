"""SQL functions that turn IPv4 text into a number and locate it among address blocks.

``ip_number(ip)`` is a scalar function.  ``ip_locate(number)`` is a table function for lateral joins:

    SELECT * FROM (SELECT ip, ip_number(ip) AS number FROM logins) LEFT JOIN LATERAL ip_locate(number)

Spark plans it as a join on fixed buckets of the address space.  Blocks that fit its limit for broadcasts are
loaded once per worker; more of them are shuffled with the addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.operators.joins import ip_ranges

BUCKET_BITS = 16

_TRIMMED = r"regexp_replace(ip, r'^[ \t\n\r\f\x0B\x{3000}]+|[ \t\n\r\f\x0B\x{3000}]+$', '')"
_OCTETS = f"transform(split({_TRIMMED}, '[.]'), part -> try_cast(part AS BIGINT))"


def register_ip_lookup(spark: SparkSession, blocks: DataFrame) -> None:
    """Register ``ip_number`` and ``ip_locate`` for ``blocks``, disjoint ranges with lo, hi, province and city."""
    ip_ranges(blocks, BUCKET_BITS).createOrReplaceTempView("ip_locate_ranges")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ip_number(ip STRING) RETURNS BIGINT
        RETURN CASE WHEN {_TRIMMED} RLIKE '^[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}$' AND array_max({_OCTETS}) <= 255
                    THEN aggregate({_OCTETS}, 0L, (number, part) -> number * 256 + part) END""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ip_locate(number BIGINT) RETURNS TABLE (province STRING, city STRING)
        RETURN SELECT province, city FROM ip_locate_ranges
               WHERE _b = shiftright(number, {BUCKET_BITS}) AND lo <= number AND hi >= number""")
