"""Calls to remote services, overlapped within each task, and tables of their replies.

``enrich_remote`` sends the requests of rows to a service (a web API, a SQL
or document store) through a client made once per task, keeps up to
``capacity`` requests in flight with a thread pool, and adds the reply (or
a field of a JSON reply) as a column.  A failure or an error status gives
null for that row; the task continues.  Rows come back in input order
within each Arrow batch, although requests finish in any order.  Calls
are at-least-once: a retried task calls the service again.

``ask_missing`` asks once for each distinct value of a whole table and keeps
the replies, from which ``latest_answers`` picks the good ones.  Join those to
the rows: a value that a third of all rows hold then costs one request.

Clients implement ``call(request) -> (status, body)``.  ``HttpClient`` is a
plain ``urllib`` client; tests and stores pass their own.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.sinks.keyed import KeyedTable
from riverbed.sources.messages import is_object, parsed


class HttpClient:
    """GET (or POST with a body) to ``url_template.format(**request)``."""

    def __init__(self, url_template: str, method: str = "GET", timeout: float = 5.0):
        self.url_template, self.method, self.timeout = url_template, method, timeout

    def call(self, request: dict) -> tuple[int, str]:
        body = request.pop("_body", None)
        data = json.dumps(body).encode() if body is not None else None
        req = urllib.request.Request(self.url_template.format(**request), data=data, method=self.method,
                                     headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return resp.status, resp.read().decode("utf-8")


# A reply with one of these statuses won't change if the request is repeated: an answer, a bad request or a miss.
SETTLED = (200, 400, 404)


def _reply(client: object, request: dict) -> tuple[int | None, str | None]:
    """Status and body of one request; both are null if it fails or lacks a value."""
    if any(pd.isna(v) for v in request.values()):
        return None, None
    try:
        return client.call(dict(request))
    except Exception:
        return None, None


def _extract(body: str | None, path: list[str] | None):
    if body is None or not path:
        return body
    try:
        value = json.loads(body)
        for p in path:
            value = value[int(p)] if isinstance(value, list) else value[p]
        return value if isinstance(value, str) or value is None else json.dumps(value)
    except (ValueError, KeyError, IndexError, TypeError):
        return None


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def enrich_remote(df: DataFrame, request_cols: list[str], client: Callable[[], object], name: str,
                  path: list[str] | None = None, capacity: int = 10, remembered: int = 100_000) -> DataFrame:
    """Add ``name``: the service reply for each row's ``request_cols`` (null on failure).

    Works on streams as well.  A task asks once for rows with equal requests and remembers up to
    ``remembered`` settled replies, misses included.
    """
    def run(batches):
        service, known = client(), {}

        def ask(request: tuple) -> tuple[int | None, str | None]:
            status, body = _reply(service, dict(zip(request_cols, request)))
            return status, _extract(body, path) if status == 200 else None

        with ThreadPoolExecutor(max_workers=capacity) as pool:
            for pdf in batches:
                requests = list(pdf[request_cols].astype(object).itertuples(index=False, name=None))
                new = [request for request in dict.fromkeys(requests) if request not in known]
                known.update(zip(new, pool.map(ask, new)))
                pdf[name] = [known[request][1] for request in requests]
                for request in new:
                    if known[request][0] not in SETTLED:
                        del known[request]
                for request in list(known)[:max(0, len(known) - remembered)]:
                    del known[request]
                yield pdf

    return df.mapInPandas(run, f"{_ddl(df)}, `{name}` string")


def ask_each(requests: DataFrame, client: Callable[[], object], capacity: int = 10) -> DataFrame:
    """Send each row as one request, and add ``status`` and ``body`` of its reply, null if it fails."""
    def run(batches):
        service = client()
        with ThreadPoolExecutor(max_workers=capacity) as pool:
            for pdf in batches:
                replies = list(pool.map(lambda request: _reply(service, request), pdf.to_dict("records")))
                pdf["status"] = pd.array([status for status, _ in replies], "Int32")
                pdf["body"] = pd.Series([body for _, body in replies], dtype=object, index=pdf.index)
                yield pdf

    return requests.mapInPandas(run, f"{_ddl(requests)}, status int, body string")


def ask_missing(rows: DataFrame, replies: KeyedTable, client: Callable[[], object], capacity: int = 10) -> None:
    """Ask once for every distinct request in ``rows`` that has no settled reply yet, and store the replies.

    The keys of ``replies`` are the columns that make up a request.  A later run asks for new values and repeats
    failed requests only, so a job can be stopped and started again without asking twice.
    """
    spark = rows.sparkSession
    requests, batches = rows.select(*replies.keys).dropna().distinct(), replies.batches(spark)
    if batches:
        settled = replies.read(spark).where(F.col("status").isin(*SETTLED))
        requests = requests.join(settled, replies.keys, "left_anti")
    replies.upsert(ask_each(requests, client, capacity), max(batches, default=-1) + 1)


def latest_answers(replies: DataFrame, request: dict[str, Column], order: str, answers: dict[str, Column]) -> DataFrame:
    """One row per request with the ``answers`` from its latest good reply.

    A reply is good if its ``status`` is 200 and its ``body`` is whole JSON, which ``answers`` read as the VARIANT
    column ``reply``.  An answer is null where the reply doesn't hold it, and a request without a good reply has no row.
    """
    good = (replies.where(F.col("status") == 200).select(F.col(order).alias("_order"), parsed("body").alias("reply"),
                                                        *[value.alias(name) for name, value in request.items()])
            .where(is_object(F.col("reply"))))
    found = F.struct(*[value.alias(name) for name, value in answers.items()])
    latest = good.groupBy(*request).agg(F.max_by(found, "_order").alias("_found"))
    return latest.select(*request, "_found.*")


def lookup_remote(df: DataFrame, key: str, client: Callable[[], object], name: str, capacity: int = 10) -> DataFrame:
    """Point lookups of ``key`` in a remote store; a miss or failure gives null (never the text 'null')."""
    out = enrich_remote(df, [key], client, name, capacity=capacity)
    return out.withColumn(name, F.when(F.col(name) != "null", F.col(name)))
