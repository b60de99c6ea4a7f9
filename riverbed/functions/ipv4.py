"""Dotted IPv4 text to its integer value, and IP block lines to ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.text import strip_ws

DOTTED_QUAD = "^[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}$"


def ip_to_long(c) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for valid text, else null.

    The text is trimmed first; each of the four parts must be 0 to 255.
    """
    s = strip_ws(F.col(c) if isinstance(c, str) else c)
    parts = F.split(s, "\\.")
    octets = [F.try_element_at(parts, F.lit(i)).cast("long") for i in range(1, 5)]
    in_range = F.lit(True)
    for o in octets:
        in_range = in_range & (o <= 255)
    value = (F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16)
             + F.shiftleft(octets[2], 8) + octets[3])
    return F.when(s.rlike(DOTTED_QUAD) & in_range, value)


def parse_blocks(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Pipe-separated block lines to (lo, hi, province, city); empty fields are null."""
    f = F.split(F.col(line_col), "\\|", -1)

    def field(i):
        v = F.try_element_at(f, F.lit(i + 1))
        return F.when(v == "", F.lit(None).cast("string")).otherwise(v)

    return lines.select(
        field(2).try_cast("bigint").alias("lo"),
        field(3).try_cast("bigint").alias("hi"),
        field(6).alias("province"),
        field(7).alias("city"),
    ).drop("_")
