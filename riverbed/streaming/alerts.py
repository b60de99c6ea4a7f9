"""Streaming forms of the per-key alerts: state carried across micro-batches.

Each key keeps only what its rule needs (the previous value, or one flag and
its deadline) in Spark's state store, so a key's history is never held.
Within a micro-batch a key's rows are taken in ``order``; across batches
they are taken in arrival order, which equals the batch result when new
files arrive in time order.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout


def _rows(pdfs, order: Sequence[str]) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(list(order), kind="mergesort")


def previous_value_alerts(stream: DataFrame, key: str, order: Sequence[str], id_col: str, value: str,
                          threshold: float, rule: str = "jump", carry: Sequence[str] = ()) -> DataFrame:
    """``(key, id, previous, current)`` when a value jumps by more than ``threshold`` (or, with ``rule='rise'``, rises).

    The state per key is the previous value; a key's first row never alerts.
    ``carry`` names text columns of the alerting row to keep in the output.
    """
    carry = list(carry)
    out_schema = ", ".join([f"{key} string, {id_col} long, previous double, current double",
                            *[f"{c} string" for c in carry]])

    def step(k, pdfs, state):
        rows = _rows(pdfs, order)
        if rows.empty:
            return
        prev = state.get[0] if state.exists else None
        out = []
        extra = [rows[c].to_numpy() for c in carry]
        for i, (rid, v) in enumerate(zip(rows[id_col].to_numpy(), rows[value].to_numpy())):
            if prev is not None and ((abs(v - prev) > threshold) if rule == "jump" else (v > prev)):
                out.append((k[0], int(rid), float(prev), float(v), *[e[i] for e in extra]))
            prev = float(v)
        state.update((prev,))
        yield pd.DataFrame(out, columns=[key, id_col, "previous", "current", *carry])

    return stream.groupBy(key).applyInPandasWithState(step, out_schema, "previous double", "append",
                                                      GroupStateTimeout.NoTimeout)


def small_then_large_stream(payments: DataFrame, small: float = 1.00, large: float = 500.00,
                            within_seconds: int = 60, delay: str = "1 minute") -> DataFrame:
    """Fraud flags on a payment stream: a payment under ``small`` followed by one over ``large`` within a minute.

    The state per account is one flag (the small payment) and its deadline;
    an event-time timeout drops the flag once the watermark passes the
    deadline, so idle accounts hold no state.
    """
    out_schema = "account_id long, small_payment_id long, large_payment_id long, large_amount double"
    micros = within_seconds * 1_000_000

    def step(k, pdfs, state):
        if state.hasTimedOut:
            state.remove()
            return
        rows = _rows(pdfs, ["pay_time", "payment_id"])
        if rows.empty:
            return
        flag = state.get if state.exists else None
        out = []
        times = rows["pay_time"].astype("int64").to_numpy() // 1000
        for pid, t, amount in zip(rows["payment_id"].to_numpy(), times, rows["amount"].to_numpy()):
            if flag is not None and amount > large and t - flag[1] < micros:
                out.append((int(k[0]), int(flag[0]), int(pid), float(amount)))
            flag = (int(pid), int(t)) if amount < small else None
        if flag is None:
            state.remove()
        else:
            state.update(flag)
            state.setTimeoutTimestamp((flag[1] + micros) // 1000 + 1)
        yield pd.DataFrame(out, columns=["account_id", "small_payment_id", "large_payment_id", "large_amount"])

    watermarked = payments.withWatermark("pay_time", delay)
    return watermarked.groupBy("account_id").applyInPandasWithState(
        step, out_schema, "small_id long, small_us long", "append", GroupStateTimeout.EventTimeTimeout)


def silence_alerts(readings: DataFrame, within_seconds: int = 60, delay: str = "10 seconds") -> DataFrame:
    """Alerts for sensors that have sent nothing for ``within_seconds``, while they are still silent.

    ``readings`` has ``sensor_id``, ``reading_id``, ``ts_sec`` and ``event_time``.  The state per sensor is its
    latest reading.  An alert goes out when the watermark passes the deadline or, if that comes first, with the
    next reading.  Readings more than ``delay`` behind the latest event time are too late to end a silence.
    """
    columns = ["sensor_id", "last_reading_id", "alert_ts"]

    def step(k, pdfs, state):
        last = state.get if state.exists else None
        if state.hasTimedOut:
            state.update((last[0], last[1], True))
            yield pd.DataFrame([(k[0], last[0], last[1] + within_seconds)], columns=columns)
            return
        rows = _rows(pdfs, ["ts_sec", "reading_id"])
        if rows.empty:
            return
        out = []
        for reading, ts in zip(rows["reading_id"].tolist(), rows["ts_sec"].tolist()):
            if last is not None and (ts, reading) < (last[1], last[0]):
                continue
            if last is not None and not last[2] and ts >= last[1] + within_seconds:
                out.append((k[0], last[0], last[1] + within_seconds))
            last = (reading, ts, False)
        state.update(last)
        if not last[2]:
            state.setTimeoutTimestamp(max((last[1] + within_seconds) * 1000, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(out, columns=columns)

    return readings.withWatermark("event_time", delay).groupBy("sensor_id").applyInPandasWithState(
        step, "sensor_id string, last_reading_id long, alert_ts long",
        "reading_id long, ts_sec long, alerted boolean", "append", GroupStateTimeout.EventTimeTimeout)
