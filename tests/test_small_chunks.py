"""Order-dependent jobs give the same results when every key is cut into many small chunks."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

import riverbed.operators.running as running_ops
from riverbed.plans import  sensors, words


def test_small_chunks_sustained_rise(spark, sf001, monkeypatch):
    from tests.test_brute_force import sustained_rise_expected
    monkeypatch.setattr(running_ops, "TARGET_ROWS_PER_CHUNK", 40)
    got = {tuple(r) for r in sensors.sensor_sustained_rise(spark, sf001).collect()}
    assert got == sustained_rise_expected(sf001)


def test_one_distant_value_leaves_chunks_even(spark):
    readings = spark.range(1_000_000, 1_000_450).toDF("ts").unionByName(spark.range(1).toDF("ts"))
    chunk = running_ops.balanced_chunk(readings, [], "ts", target_rows=100)
    sizes = [r["count"] for r in readings.groupBy(chunk.alias("chunk")).count().collect()]
    assert len(sizes) >= 4 and max(sizes) <= 200


def test_chunks_stay_small_however_many_there_are(spark):
    rows = spark.range(20_000).select((F.col("id") * F.col("id")).alias("at"), (F.col("id") % 7).alias("value"))
    chunk = running_ops.balanced_chunk(rows, [], "at", target_rows=10)
    sizes = [r["count"] for r in rows.groupBy(chunk.alias("chunk")).count().collect()]
    assert len(sizes) == 2000 and max(sizes) <= 20
    totals = running_ops.running(rows, [], ["at"], chunk, {"total": ("sum", F.col("value"))}).orderBy("at").collect()
    assert [r.total for r in totals] == list(accumulate(n % 7 for n in range(20_000)))


def shuffled_bytes(df):
    """What the exchanges of a query write when its rows are collected."""
    df.collect()
    todo, total = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "ShuffleExchangeExec":
            total += node.metrics().apply("shuffleBytesWritten").value()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        else:
            todo += [node.children().apply(n) for n in range(node.children().size())]
    return total
