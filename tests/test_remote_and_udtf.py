"""Remote enrichment with an in-process client, and the Python table function against the built-in split."""

from pyspark.sql import functions as F

from riverbed.functions.udtf import register_split_words
from riverbed.operators.remote import enrich_remote, latest_answers, lookup_remote
from riverbed.plans import words
from riverbed.plans.enrichment import text_answer


class FakeGeo:
    """Answers like a reverse-geocoding service; made up for the test, including its failures."""

    def call(self, request):
        lon, lat = request["lon"], request["lat"]
        if lon < 0:
            raise TimeoutError("made-up timeout")
        if lat > 80:
            return 500, "server error"
        return 200, '{"result": {"province": "P%d"}}' % int(lon)


class FakeStore:
    """A point-lookup store made up for the test; a miss answers the text null."""

    names = {"A1": "Alpha", "A2": "Beta"}

    def call(self, request):
        return 200, self.names.get(request["aid"], "null")


def test_enrich_remote_nulls_on_failure(spark):
    df = spark.createDataFrame([(1, 10.5, 20.0), (2, -1.0, 20.0), (3, 5.0, 85.0), (4, None, None)],
                               "event_id long, lon double, lat double")
    out = enrich_remote(df, ["lon", "lat"], FakeGeo, "province", path=["result", "province"], capacity=3)
    assert sorted(map(tuple, out.select("event_id", "province").collect())) == [
        (1, "P10"), (2, None), (3, None), (4, None)]


def test_lookup_remote_miss_is_null(spark):
    df = spark.createDataFrame([("A1",), ("A9",), (None,), ("A2",)], "aid string")
    got = sorted(map(tuple, lookup_remote(df, "aid", FakeStore, "name").collect()), key=str)
    assert got == sorted([("A1", "Alpha"), ("A9", None), (None, None), ("A2", "Beta")], key=str)


class LoggingStore:
    """A made-up store that logs every request to a file; it fails for A3 as long as ``down`` is set."""

    def __init__(self, log, down=False):
        self.log, self.down = log, down

    def call(self, request):
        with open(self.log, "a") as log:
            log.write(request["aid"] + "\n")
        if request["aid"] == "A3" and self.down:
            return 503, "try again later"
        return (200, '{"name": "Name of %s"}' % request["aid"]) if request["aid"] != "A9" else (404, None)


def test_equal_requests_of_a_task_are_sent_once(spark, tmp_path):
    log = str(tmp_path / "log")
    ids = ["A1", "A9", "A2", "A1", "A9", None] * 500
    df = spark.createDataFrame([(n, a) for n, a in enumerate(ids)], "row long, aid string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        named = lookup_remote(df, "aid", lambda: LoggingStore(log), "reply").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r.aid, r.reply) for r in named} == {("A1", '{"name": "Name of A1"}'), ("A2", '{"name": "Name of A2"}'),
                                                 ("A9", None), (None, None)}
    assert sorted(open(log).read().split()) == ["A1", "A2", "A9"]


def test_the_latest_good_reply_counts(spark):
    replies = spark.createDataFrame([
        (1, "a", 200, '{"name": "old"}'), (2, "a", 200, '{"name": "new"}'), (3, "a", 200, '{"name": "cu'), (4, "a", 500, "{}"),
        (5, "b", 200, '{"name": ["no text"]}'), (6, "c", None, None)], "reply_id long, key string, status int, body string")
    names = latest_answers(replies, {"key": F.col("key")}, "reply_id", {"name": text_answer("$.name")})
    assert sorted(map(tuple, names.collect())) == [("a", "new"), ("b", None)]


def test_python_table_function_matches_builtin(spark, odd):
    fn = register_split_words(spark)
    py = spark.sql(f"SELECT t.line_id, w.pos, w.word, w.word_length FROM {{lines}} t, LATERAL {fn}(t.line) w",
                   lines=words.shards(spark, odd))
    assert sorted(map(tuple, py.collect())) == sorted(map(tuple, words.line_split_table_function(spark, odd).collect()))
