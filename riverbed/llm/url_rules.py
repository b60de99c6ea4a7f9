r"""Allow and block rules for URLs, of which only a few are tried on each URL.

A rule is a host followed by the start of a path, such as ``example.com/en/``; ``*`` stands for any
characters.  It fits its host and all subdomains.  Trying every rule on every URL would cost rules
times URLs, so each rule is filed under one literal token that any fitting URL must contain: the one
that is rarest among the URLs at hand.  The tokens of a URL fetch its candidates, and only those run
their regular expressions.  A rule without such a token is filed for all URLs.

Site rules decide first, the longest fitting one winning.  Where none fits, a URL is blocked if a
pattern rule fits and else allowed.  A null URL has no host and no path, so no rule fits it.

The rules come from a Python list and travel in the query plan, so what each task gets is bounded by
that list.  URLs are read once for the token counts and once for the verdicts, and never shuffled.
"""

from __future__ import annotations

import json
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import configure
from riverbed.tables import read_table

ALLOW, BLOCK = "allow", "block"

SITE_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

# Hosts that serve spam, betting, tracking or adult pages, and pages that hold no text of their own.  A rule
# without an end, such as ``ads-track``, also fits longer words: ``ads-tracker.example.org``.
PATTERN_RULES = (
    (BLOCK, "spam-farm.*/"),
    (BLOCK, "cheap-pills.*/"),
    (BLOCK, "casino-win.*/"),
    (BLOCK, "free-bets.*/"),
    (BLOCK, "ad-track"),
    (BLOCK, "ads-track"),
    (BLOCK, "adult-x"),
    (BLOCK, "*/wp-login.php"),
)

SEPARATOR = r"[^A-Za-z0-9]+"
RULE_TYPE = "array<array<struct<token:string,rule:string,verdict:string,regex:string,site:boolean>>>"


def url_parts(url: str) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty without ``://``."""
    known = F.coalesce(F.col(url), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(known, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(known, pattern, 2)


def required_tokens(rule: str) -> list[str]:
    """Tokens that every URL which the rule fits contains whole."""
    return re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", rule)


def rule_regex(rule: str) -> str:
    return r"(?s)^(?:[^/]*\.)?" + ".*".join(re.escape(part) for part in rule.split("*"))


def token_counts(addresses: DataFrame, address: str, tokens: Sequence[str]) -> dict[str, int]:
    """How many addresses hold each of the rules' tokens; one row per token reaches the driver."""
    wanted = F.from_json(F.lit(json.dumps(sorted(set(tokens)))), "array<string>")
    found = addresses.select(F.explode(F.array_intersect(F.split(address, SEPARATOR), wanted)).alias("token"))
    return {row["token"]: row["count"] for row in found.groupBy("token").count().collect()}


def rule_index(site_rules: Sequence[tuple[str, str]], pattern_rules: Sequence[tuple[str, str]],
               counts: dict[str, int]) -> tuple[Column, int]:
    """The rules in buckets by the hash of their rarest token, and the number of buckets.

    One more bucket at the end holds the rules that have no token.
    """
    size = 2 * (len(site_rules) + len(pattern_rules)) + 1
    buckets = defaultdict(list)
    for rules, site in ((site_rules, True), (pattern_rules, False)):
        for verdict, rule in rules:
            token = min(required_tokens(rule), key=lambda t: (counts.get(t, 0), t), default=None)
            entry = {"token": token, "rule": rule, "verdict": verdict, "regex": rule_regex(rule), "site": site}
            buckets[size if token is None else zlib.crc32(token.encode()) % size].append(entry)
    return F.from_json(F.lit(json.dumps([buckets[n] for n in range(size + 1)])), RULE_TYPE), size


def judge_urls(pages: DataFrame, url: str = "url", site_rules: Sequence[tuple[str, str]] = SITE_RULES,
               pattern_rules: Sequence[tuple[str, str]] = PATTERN_RULES) -> DataFrame:
    """All rows and columns of ``pages`` as ``page``, with host, path, rule (null if no site rule fits) and verdict."""
    host, path = url_parts(url)
    parts = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    addressed = parts.withColumn("address", F.concat("host", "path"))
    tokens = [t for _, rule in (*site_rules, *pattern_rules) for t in required_tokens(rule)]
    index, size = rule_index(site_rules, pattern_rules, token_counts(addressed, "address", tokens))

    held = F.array_distinct(F.split("address", SEPARATOR))
    fetched = F.flatten(F.transform(held, lambda t: F.filter(
        F.get(index, F.crc32(t).cast("long") % size), lambda r: r["token"] == t)))
    fits = F.filter(F.concat(fetched, F.get(index, F.lit(size))), lambda r: F.regexp_like("address", r["regex"]))
    judged = addressed.withColumn("fits", fits)
    longest = F.array_max(F.transform(F.filter("fits", lambda r: r["site"]), lambda r: F.struct(
        F.length(r["rule"]).alias("length"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    blocked = F.exists("fits", lambda r: ~r["site"] & (r["verdict"] == BLOCK))
    return judged.withColumn("best", longest).select(
        "page", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(blocked, F.lit(BLOCK)).otherwise(F.lit(ALLOW))).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules for its host and path."""
    pages = read_table(configure(spark), folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page.page_id", "host", "path", "rule", "verdict")
