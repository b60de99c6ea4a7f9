"""Jobs with no SQL statement, checked against straightforward Python over the same tables."""

import math
import os
import re

import pandas as pd
import pytest

from riverbed.plans import activity, search, sensors

TOKEN = re.compile(r"[^\W_]+")


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def trimmed(s):
    return s.str.strip(" \t\n\r\f\x0b　")


def sustained_rise_expected(folder, hold=10):
    r = table(folder, "sensor_readings")
    horizon = int(r["ts_sec"].max())
    r = r[r["temperature"].notna()].copy()
    r["sensor_id"] = trimmed(r["sensor_id"])
    out = set()
    for sid, g in r.sort_values(["ts_sec", "reading_id"]).groupby("sensor_id", sort=False):
        prev, deadline, arm = None, None, None
        for rid, ts, t in zip(g["reading_id"], g["ts_sec"], g["temperature"]):
            if deadline is not None and ts >= deadline:
                out.add((sid, arm, deadline))
                deadline = None
            if prev is not None and t > prev and deadline is None:
                deadline, arm = int(ts) + hold, int(rid)
            elif prev is not None and t < prev:
                deadline = None
            prev = t
        if deadline is not None and deadline <= horizon:
            out.add((sid, arm, deadline))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sustained_rise(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {tuple(r) for r in sensors.sensor_sustained_rise(spark, folder).collect()}
    assert got == sustained_rise_expected(folder)
    assert got


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_burst_summaries(spark, request, which):
    folder = request.getfixturevalue(which)
    r = table(folder, "sensor_readings")
    horizon = int(r["ts_sec"].max())
    r = r[r["temperature"].notna()].copy()
    r["sensor_id"] = trimmed(r["sensor_id"])
    want = set()
    for sid, g in r.sort_values(["ts_sec", "reading_id"]).groupby("sensor_id", sort=False):
        start, last, n, hi = None, None, 0, None
        for ts, t in zip(g["ts_sec"], g["temperature"]):
            if last is not None and ts - last >= 10:
                want.add((sid, start, last, last + 10 if last + 10 <= horizon else None, n, hi))
                start, n, hi = None, 0, None
            start = ts if start is None else start
            last, n, hi = ts, n + 1, t if hi is None else max(hi, t)
        want.add((sid, start, last, last + 10 if last + 10 <= horizon else None, n, hi))
    got = {tuple(x) for x in sensors.sensor_burst_summaries(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_highlight(spark, request, which):
    folder = request.getfixturevalue(which)
    d = table(folder, "search_docs")
    want = {}
    for doc_id, content in zip(d["doc_id"], d["content"]):
        if content is None:
            continue
        spans = [m.span() for m in TOKEN.finditer(content) if m.group().lower() == "amber"]
        if not spans:
            continue
        out, pos = [], 0
        for a, b in spans:
            out += [content[pos:a], "<em>", content[a:b], "</em>"]
            pos = b
        want[doc_id] = "".join(out) + content[pos:]
    got = {r["doc_id"]: r["highlighted"] for r in search.search_highlight(spark, folder).collect()}
    assert got == want
    assert got


def inside_polygon(lat, lon, vertices):
    inside = False
    n = len(vertices)
    for i in range(n):
        (y1, x1), (y2, x2) = vertices[i], vertices[(i + 1) % n]
        if (y1 > lat) != (y2 > lat) and lon < (x2 - x1) * (lat - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def test_polygon(spark, sf001):
    d = table(sf001, "search_docs")
    want = set()
    for doc_id, loc in zip(d["doc_id"], d["location"]):
        if loc is None or loc["lat"] is None or loc["lon"] is None:
            continue
        if inside_polygon(loc["lat"], loc["lon"], search.POLYGON):
            want.add(doc_id)
    got = {r["doc_id"] for r in search.geo_polygon(spark, sf001).collect()}
    assert got == want and got


def test_approx_reach_within_bound(spark, sf001):
    exact = {(r["aid"], r["event_type"]): r["users"] for r in activity.activity_reach(spark, sf001).collect()}
    for r in activity.activity_reach_approx(spark, sf001).collect():
        users = exact[(r["aid"], r["event_type"])]
        assert math.isclose(r["users_estimate"], users, rel_tol=0.10), (r, users)


def test_arrival_windows_cover_every_event(spark, sf001):
    out = activity.events_arrival_windows(spark, sf001)
    events = activity.distinct_events(spark, sf001).where("aid IS NOT NULL").count()
    totals = {r["kind"]: r["n"] for r in out.groupBy("kind").agg({"events": "sum"}).withColumnRenamed(
        "sum(events)", "n").collect()}
    assert totals == {"tumbling": events, "sliding": 2 * events, "session": events}


def test_window_min_with_offset(spark, odd):
    r = table(odd, "sensor_readings")
    r = r[r["temperature"].notna()].copy()
    r["sensor_id"] = trimmed(r["sensor_id"])
    size, step, offset = 15, 5, -8 * 3600 + 2
    want = {}
    for sid, rid, ts, t in zip(r["sensor_id"], r["reading_id"], r["ts_sec"], r["temperature"]):
        first = ts - ((ts - offset) % step)
        for s in range(first - size + step, first + 1, step):
            cur = want.get((sid, s))
            if cur is None or (t, -ts, -rid) < cur:
                want[(sid, s)] = (t, -ts, -rid)
    want = {(k[0], k[1], k[1] + size, v[0], -v[1]) for k, v in want.items()}
    got = {tuple(x) for x in sensors.window_min(sensors.keyed(spark, odd), size, step, offset).collect()}
    assert got == want and got
