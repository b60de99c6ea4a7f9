"""A Python table function that splits a line into ASCII words, for SQL ``LATERAL`` joins.

The built-in form, ``LATERAL VIEW posexplode(filter(split(line, '[^A-Za-z0-9_]+'), ...))``,
stays in the JVM and is what the jobs use; this one is for callers who need
per-line Python logic beside the split.  It is registered under a name and
called as ``SELECT ... FROM lines, LATERAL split_words(line)``.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

WORD = re.compile(r"[A-Za-z0-9_]+")


@udtf(returnType="pos int, word string, word_length int")
class SplitWords:
    def eval(self, line: str | None):
        if line is None:
            return
        for pos, m in enumerate(WORD.finditer(line)):
            yield pos, m.group(), len(m.group())


def register_split_words(spark: SparkSession, name: str = "split_words") -> str:
    spark.udtf.register(name, SplitWords)
    return name
