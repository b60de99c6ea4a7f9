"""Quality rules, URL rules, mixing, sharding, toxicity and surrogates on small rows and on the tables."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from riverbed.llm import curve_shards, mixing, quality, surrogates, toxicity, url_rules


def test_repeated_words_match_brute_force():
    for text in ["a b c a b c", "a a a a", "x a b c y a b c z", "a b", "a b c d", ""]:
        words = text.split()
        windows = [tuple(words[n:n + 3]) for n in range(len(words) - 2)]
        covered = {n + k for n, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.count_repeated_words(text.encode().split()) == len(covered), text


def test_policies_and_ablations(spark, odd_documents, no_documents):
    good = " ".join(f"plain{n}" for n in range(60))
    rows = [(1, good), (2, good + " ###########"), (3, "short"), (4, None), (5, "again and again " * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = quality.quality_ledger(docs)
    assert {r["doc_id"] for r in ledger.where(quality.passes()).collect()} == {1}
    assert {r["doc_id"] for r in ledger.where(quality.passes("base-1")).collect()} == {1, 2}
    only = {r["rule"]: (r["failed"], r["only_by_this"]) for r in quality.ablations(ledger).collect()}
    assert only["few_words"] == (2, 2) and only["symbols"] == (1, 1) and only["repeated_words"] == (1, 1)
    assert [r["doc_id"] for r in quality.keep_good(docs).collect()] == [1]
    assert quality.quality_ledger(odd_documents).count() == odd_documents.count()
    assert quality.keep_good(no_documents).count() == 0


def test_url_rules(spark):
    urls = {"https://www.example.com/en/1": ("www.example.com/en/", "allow"), "http://A.Example.com/en/x?q": ("example.com/en/", "block"),
            "http://badexample.com/en/": ("com/", "allow"), "http://a.net/es/": ("net/es/", "block"), "http://a.net/ES/": (None, "allow"),
            "http://x.com": (None, "allow"), "http://spam-farm.example.org/a": (None, "block"), "no address": (None, "allow"),
            None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    found = url_rules.judge_urls(pages).select("page.url", "rule", "verdict").collect()
    assert {r["url"]: (r["rule"], r["verdict"]) for r in found} == urls
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_every_pattern_rule_blocks(spark):
    blocked = {"spam-farm.*/": "http://spam-farm.example.org/a", "cheap-pills.*/": "https://www.cheap-pills.example.net/de/1",
               "casino-win.*/": "http://m.casino-win.example.org/", "free-bets.*/": "http://free-bets.example.org/x?y",
               "ad-track": "http://ad-tracker.example.org/a", "ads-track": "https://m.ads-track.example.org",
               "adult-x": "https://m.Adult-X.example.net/en/1", "*/wp-login.php": "http://blog.example.org/a/wp-login.php"}
    assert list(blocked) == [rule for _, rule in url_rules.PATTERN_RULES]
    fine = ["http://adult-education.example.org/a", "http://example.org/ads-track", "http://roads-track.example.org/"]
    pages = spark.createDataFrame([(u,) for u in (*blocked.values(), *fine)], "url string")
    found = {r["url"]: r["verdict"] for r in url_rules.judge_urls(pages).select("page.url", "verdict").collect()}
    assert found == dict.fromkeys(blocked.values(), "block") | dict.fromkeys(fine, "allow")


def test_mix_meets_targets_and_repeats(spark, sf001, odd_documents, no_documents):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    plan = mixing.plan_mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken, target, largest = Counter(), {}, defaultdict(int)
    for r in plan:
        assert 0 <= r["copies"] <= mixing.MAX_REPEATS
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert abs(sum(target.values()) - sum(r["size"] for r in plan)) < 1
    again = mixing.plan_mix(docs.repartition(7)).select("doc_id", "copies").collect()
    assert {r["doc_id"]: r["copies"] for r in again} == {r["doc_id"]: r["copies"] for r in plan}
    assert mixing.plan_mix(odd_documents).count() == odd_documents.count()
    assert mixing.mix_documents(odd_documents).columns == odd_documents.columns
    assert mixing.mix_documents(no_documents).count() == 0


def test_mix_counts_rows_without_ids_apart(spark):
    rows = [(None, f"word{n} and more", f"s{n % 3}") for n in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter(r["source"] for r in mixing.mix_documents(docs).collect())
    assert taken == {"s0": 10, "s1": 20, "s2": 30}


def test_capped_targets_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 10), (None, 0)], "source string, source_size long")
    target = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert target == {"a": 78.0, "b": 3.0, "c": 30.0, None: 0.0}


def test_curve_visits_neighbours():
    points = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1)
    order = np.argsort(place := curve_shards.hilbert_index(points, 3))
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(points[:, order], axis=1)).sum(axis=0) == 1).all()


def test_shards_are_even_and_prune(spark, sf001, odd_documents, no_documents, tmp_path):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    slots = defaultdict(list)
    for r in curve_shards.shard_documents(docs).collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 24 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    path = f"file://{tmp_path}/shards"
    curve_shards.write_shards(docs, path)
    written = spark.read.parquet(path)
    assert written.count() == docs.count()
    span = written.groupBy("shard").agg(F.count_distinct("source").alias("sources")).agg(F.avg("sources")).first()[0]
    assert span < docs.select("source").distinct().count() / 2
    assert curve_shards.shard_documents(odd_documents).count() == odd_documents.count()
    assert curve_shards.shard_documents(no_documents).count() == 0


def test_toxicity_on_held_out_labels(spark, odd_documents, no_documents):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where("doc_id % 5 > 0"))
    scored = toxicity.score_documents(docs, model).withColumnRenamed("toxic", "found")
    counts = {(r["toxic"], r["found"]): r["count"] for r in
              scored.join(labels.where("doc_id % 5 = 0"), "doc_id").groupBy("toxic", "found").count().collect()}
    assert counts[1, True] >= 0.9 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) <= 0.01 * counts[0, False]
    assert toxicity.score_documents(odd_documents, model).count() == odd_documents.count()
    assert toxicity.fit(no_documents, labels) == toxicity.Model()


def test_surrogates_keep_format_and_identity(spark, odd_documents, no_documents):
    # All persons, numbers and addresses here are made up for the test.
    texts = ["call +1 (918) 555-3922 or 918-555-3922", "Jo.b_1@Mail.example.com, jo.b_1@mail.example.com",
             "card 4111 1111 1111 1111", "from 10.0.0.1 to 10.0.0.2", "Mrs. Anna Berg and Herr Berg", "г-жа Анна Иванова",
             "plain text of 2024, 3 words"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    new = {r["text"]: r["replaced"] for r in surrogates.replace_personal_data(docs, "k").select("document.text", "replaced").collect()}
    phones = re.fullmatch(r"call \+1 \((\d{3})\) (\d{3}-\d{4}) or (\d{3})-(\d{3}-\d{4})", new[texts[0]]).groups()
    assert phones[:2] == phones[2:] and "3922" not in new[texts[0]]
    assert len(set(new[texts[1]].split(", "))) == 1 and "jo.b" not in new[texts[1]].lower()
    assert spark.sql(f"SELECT luhn_check('{re.sub('[^0-9]', '', new[texts[2]])}')").first()[0]
    assert re.fullmatch(r"card (\d{4} ){3}\d{4}", new[texts[2]])
    assert len(set(re.findall(r"[\d.]{7,}", new[texts[3]]))) == 2
    woman, man = re.fullmatch(r"Mrs\. \w+ (\w+) and Herr (\w+)", new[texts[4]]).groups()
    assert woman == man != "Berg" and re.fullmatch(r"г-жа [А-Я][а-я]+ [А-Я][а-я]+", new[texts[5]])
    assert new[texts[6]] == texts[6]
    assert surrogates.replace_personal_data(odd_documents, "k").count() == odd_documents.count()
    assert surrogates.replace_personal_data(no_documents, "k").count() == 0


def test_clashing_surrogates_are_hashed_again(spark, monkeypatch):
    def few(kind, value, attempt, key):
        return F.pmod(F.xxhash64(value, attempt), F.lit(40)).cast("string")
    monkeypatch.setattr(surrogates, "surrogate", few)
    entities = spark.createDataFrame([("ip", f"v{n}") for n in range(20)], "kind string, value string")
    moved = {r["value"]: r["attempt"] for r in surrogates.settle_clashes(entities, "k").collect()}
    given = entities.select("value", few(None, F.col("value"), F.create_map(*[F.lit(x) for v in range(20) for x in (
        f"v{v}", moved.get(f"v{v}", 0))])[F.col("value")], "k").alias("s")).collect()
    assert moved and len({r["s"] for r in given}) == 20


def test_tokens_keep_their_letter_case(spark):
    # The token is made up for the test.
    token = "9af3" * 10
    docs = spark.createDataFrame([(f"TOKEN = {token.upper()}; token = {token}; id = {'12' * 16}",)], "text string")
    new = surrogates.replace_personal_data(docs, "k").first()["replaced"]
    upper, lower = re.fullmatch(r"TOKEN = ([0-9A-F]{40}); token = ([0-9a-f]{40}); id = [0-9a-f]{32}", new).groups()
    assert upper == lower.upper() and lower != token


def test_surrogates_never_run_out(spark):
    # Addresses and names are made up for the test.
    entities = spark.createDataFrame([("email", f"{c}@x.com") for c in "abcdefghijklmnopqrstuvwxyz"], "kind string, value string")
    tries = entities.crossJoin(spark.range(8).select(F.col("id").cast("int").alias("attempt")))
    made = tries.select(surrogates.surrogate(F.col("kind"), F.col("value"), F.col("attempt"), "k").alias("s"))
    assert made.distinct().count() > entities.count()
    moved = surrogates.settle_clashes(entities, "k")
    tried = entities.join(moved, ["kind", "value"], "left").fillna(0, ["attempt"])
    given = [r["s"] for r in tried.select(surrogates.surrogate(F.col("kind"), F.col("value"), F.col("attempt"), "k").alias("s")).collect()]
    assert len(set(given)) == 26 and all(re.fullmatch(r"[a-z]@[a-z]{10}\.example", s) for s in given)
    late = spark.createDataFrame([("name", "smith"), ("name", "иванов"), ("ip", "10.0.0.1")], "kind string, value string").select(
        "value", *[surrogates.surrogate(F.col("kind"), F.col("value"), F.lit(n), "k").alias(f"a{n}") for n in (0, 9)]).collect()
    long = {r["value"]: (len(r["a0"]), len(r["a9"])) for r in late if r["value"] != "10.0.0.1"}
    assert long == {"smith": (10, 22), "иванов": (10, 22)}
    assert [int(r["a9"].split(".")[0]) > 255 for r in late if r["value"] == "10.0.0.1"] == [True]


def test_people_of_one_family_stay_apart(spark):
    # All persons are made up for the test.
    given = ["Adam", "Paul", "J", "K", *(a + b for a in ("Al", "Ber", "Cor", "Dan") for b in ("an", "en", "in", "on", "un"))]
    docs = spark.createDataFrame([(g, f"Mr {g} Smith, Mr. {g} Jones, Mrs {g} Smith and Mr Smith") for g in given], "given string, text string")
    found = surrogates.replace_personal_data(docs, "k").select("document.given", "replaced").collect()
    people = {r["given"]: re.fullmatch(r"Mr (\w+) (\w+), Mr\. (\w+) (\w+), Mrs (\w+) (\w+) and Mr (\w+)", r["replaced"]).groups() for r in found}
    assert len({p[0] for p in people.values()}) == len({p[4] for p in people.values()}) == len(given)
    assert all(p[0] == p[2] != g and p[1] == p[5] == p[6] != p[3] for g, p in people.items())
    assert len({p[1] for p in people.values()}) == 1


def test_clashing_given_names_are_replaced_anew(spark, monkeypatch):
    # All persons are made up for the test.
    monkeypatch.setattr(surrogates, "SYLLABLES", dict.fromkeys(surrogates.SYLLABLES, " ".join(["ba"] * 15 + ["zo"])))
    given = [a + b for a in ("Al", "Ber", "Cor", "Dan", "Ed") for b in ("an", "en", "in", "on", "un")]
    docs = spark.createDataFrame([(f"Herr {g} Berg",) for g in given], "text string")
    assert surrogates.replace_personal_data(docs, "k").select("replaced").distinct().count() == len(given)
