"""Search, geo and facet jobs over ``search_docs``, and document mutations.

``search_docs`` holds three kinds of documents: blogs (title, content,
postdate, url), profiles (name, address, age, birthday, interests) and shops
(brand, name, title, location).  Tokens are lower-cased maximal runs of
Unicode letters and digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.text import search_tokens, space_tokens
from riverbed.operators.running import row_index
from riverbed.operators.search import (apply_actions, bm25, corpus_stats, haversine_km, highlight, holds,
                                       holds_any, in_box, in_polygon, patch_documents, phrase_count,
                                       replace_documents, token_pattern, tokenized, tokens_of)
from riverbed.session import work_path
from riverbed.tables import read_table

MATCH_TERMS = ["amber", "lantern"]
MULTI_TERMS = ["harbor", "signal"]
TITLE_BOOST = 2.0
COMMON_TERMS = ["stone", "amber", "fjord", "kestrel"]
COMMON_CUTOFF = 0.01
PHRASE = ["quiet", "lantern"]
PREFIX = "lan"
FUZZY_TERM = "holowey"
FUZZY_EDITS = 2
AGE_RANGE = (20, 30)
# Bounding box, polygon (lat, lon corners in order) and distance centre of the geo queries.
BOX = {"top": 40.0, "bottom": 30.0, "left": 90.0, "right": 110.0}
POLYGON = [(30.0, 90.0), (45.0, 95.0), (40.0, 120.0), (25.0, 110.0)]
CENTRE = (32.0, 100.0)
RADIUS_KM = 500.0
# Age ranges of the range facet, [from, to) with open ends as None.
AGE_RANGES = [("*-20", None, 20), ("20-40", 20, 40), ("30-50", 30, 50), ("50-*", 50, None)]
MISSING_FIELDS = ["title", "content", "age", "interests", "location"]
PAGE_FROM = 20
PAGE_SIZE = 10
SCROLL_BATCH = 100
SCORE_CHUNK = 1000.0

_TOK = r"list_filter(regexp_split_to_array(lower({f}), '[^\p{{L}}\p{{Nd}}]+'), lambda x: x <> '')"


def docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_docs")


def tdocs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the token arrays of their text fields; unused ones are pruned by the optimizer."""
    return tokenized(docs(spark, folder), "content", "title", "name", "interests")


def ranked(df: DataFrame, score: str = "score", key: str = "doc_id") -> DataFrame:
    """Add ``rank`` (1 = highest score, ties by ``key``) with a chunked row index, not one partition."""
    chunk = F.floor(-F.col(score) * SCORE_CHUNK).cast("long")
    out = row_index(df, [F.col(score).desc(), F.col(key).asc()], chunk, name="rank")
    return out


# --- full-text queries -----------------------------------------------------------------

def search_match(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose content holds 'amber' or 'lantern', ranked by BM25."""
    d = tdocs(spark, folder)
    stats = corpus_stats(d, "content", MATCH_TERMS)
    hits = d.where(holds_any("content", MATCH_TERMS)).select("doc_id", bm25("content", MATCH_TERMS, stats).alias("score"))
    return ranked(hits).select("doc_id", "score", "rank")


def _bm25_sql(field: str, terms: list[str], p: str = "") -> str:
    """CTEs ``{p}t`` (documents with the field, tokens), ``{p}s`` (statistics) and ``{p}sc`` (scores)."""
    tok = _TOK.format(f=field)
    parts = []
    for t in terms:
        tf = f"len(list_filter(tok, lambda x: x = '{t}'))"
        parts.append(f"""CASE WHEN {tf} > 0 THEN ln(1 + (s.n - s.df_{t} + 0.5) / (s.df_{t} + 0.5)) * {tf} * 2.2
            / ({tf} + 1.2 * (0.25 + 0.75 * len(tok) / s.avgdl)) ELSE 0 END""")
    dfs = ", ".join(f"count(*) FILTER (WHERE list_contains(tok, '{t}')) AS df_{t}" for t in terms)
    return f"""
{p}t AS (SELECT *, {tok} AS tok FROM search_docs WHERE {field} IS NOT NULL),
{p}s AS (SELECT count(*) AS n, avg(len(tok)) AS avgdl, {dfs} FROM {p}t),
{p}sc AS (SELECT t.*, {' + '.join(parts)} AS score FROM {p}t t, {p}s s)
"""


SEARCH_MATCH_SQL = "WITH " + _bm25_sql("content", MATCH_TERMS) + """
SELECT doc_id, score, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
FROM sc WHERE list_contains(tok, 'amber') OR list_contains(tok, 'lantern')
"""


def search_multi_match(spark: SparkSession, folder: str) -> DataFrame:
    """'harbor signal' over title (boost 2) and content; the best boosted field sets the score."""
    d = tdocs(spark, folder)
    ts = corpus_stats(d, "title", MULTI_TERMS)
    cs = corpus_stats(d, "content", MULTI_TERMS)
    hit = holds_any("title", MULTI_TERMS) | holds_any("content", MULTI_TERMS)
    score = F.greatest(F.lit(TITLE_BOOST) * bm25("title", MULTI_TERMS, ts), bm25("content", MULTI_TERMS, cs))
    return d.where(hit).select("doc_id", score.alias("score"))


SEARCH_MULTI_MATCH_SQL = ("WITH " + _bm25_sql("title", MULTI_TERMS, "ti_") + "," + _bm25_sql("content", MULTI_TERMS) + """
SELECT d.doc_id, greatest(2 * COALESCE(tsc.score, 0), COALESCE(sc.score, 0)) AS score
FROM search_docs d LEFT JOIN ti_sc tsc ON d.doc_id = tsc.doc_id LEFT JOIN sc ON d.doc_id = sc.doc_id
WHERE list_has_any(COALESCE(tsc.tok, []), ['harbor', 'signal']) OR list_has_any(COALESCE(sc.tok, []), ['harbor', 'signal'])
""")


def search_bool(spark: SparkSession, folder: str) -> DataFrame:
    """Blogs that must hold amber and must not hold glacier; harbor only adds to the score."""
    d = tdocs(spark, folder)
    stats = corpus_stats(d, "content", ["amber", "harbor"])
    keep = (F.col("doc_type") == "blog") & holds("content", "amber") & ~holds("content", "glacier")
    score = bm25("content", ["amber"], stats) + bm25("content", ["harbor"], stats)
    return d.where(keep).select("doc_id", score.alias("score"))


SEARCH_BOOL_SQL = "WITH " + _bm25_sql("content", ["amber", "harbor"]) + """
SELECT doc_id, score FROM sc
WHERE doc_type = 'blog' AND list_contains(tok, 'amber') AND NOT list_contains(tok, 'glacier')
"""


def search_common_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Rare query tokens decide the match; if all are frequent, every one must be held."""
    d = tdocs(spark, folder)
    n_docs = d.count()
    stats = corpus_stats(d, "content", COMMON_TERMS)
    rare = [t for t in COMMON_TERMS if stats["df"][t] <= COMMON_CUTOFF * n_docs]
    tokens = tokens_of("content")
    if rare:
        hits = F.lit(0)
        for t in rare:
            hits = hits + F.coalesce(F.array_contains(tokens, t), F.lit(False)).cast("int")
        return d.select("doc_id", hits.cast("int").alias("rare_hits")).where(F.col("rare_hits") > 0)
    every = F.lit(True)
    for t in COMMON_TERMS:
        every = every & holds("content", t)
    return d.where(every).select("doc_id", F.lit(0).alias("rare_hits"))


SEARCH_COMMON_TERMS_SQL = f"""
WITH t AS (SELECT doc_id, CASE WHEN content IS NOT NULL THEN {_TOK.format(f='content')} END AS tok FROM search_docs),
n AS (SELECT count(*) AS n FROM search_docs),
q AS (SELECT term, (SELECT count(*) FROM t WHERE list_contains(tok, term)) AS df FROM unnest(['stone', 'amber', 'fjord', 'kestrel']) AS u(term)),
r AS (SELECT term FROM q, n WHERE df <= 0.01 * n.n),
h AS (SELECT doc_id, CAST((SELECT count(*) FROM r WHERE list_contains(t.tok, r.term)) AS INTEGER) AS rare_hits FROM t)
SELECT doc_id, rare_hits FROM h WHERE (SELECT count(*) FROM r) > 0 AND rare_hits > 0
UNION ALL
SELECT doc_id, 0 FROM t WHERE (SELECT count(*) FROM r) = 0
  AND list_has_all(COALESCE(tok, []), ['stone', 'amber', 'fjord', 'kestrel'])
"""


def search_function_score(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles holding interest chess, scored by BM25 times min(log10(1 + 0.1 * age), 2), ranked."""
    d = tdocs(spark, folder)
    stats = corpus_stats(d, "interests", ["chess"])
    factor = F.least(F.log10(1 + 0.1 * F.col("age")), F.lit(2.0))
    hits = d.where(holds("interests", "chess") & F.col("age").isNotNull())
    scored = hits.select("doc_id", (bm25("interests", ["chess"], stats) * factor).alias("score"))
    return ranked(scored).select("doc_id", "score", "rank")


SEARCH_FUNCTION_SCORE_SQL = "WITH " + _bm25_sql("interests", ["chess"]) + """
SELECT doc_id, score * least(log10(1 + 0.1 * age), 2) AS score,
       row_number() OVER (ORDER BY score * least(log10(1 + 0.1 * age), 2) DESC, doc_id) AS rank
FROM sc WHERE list_contains(tok, 'chess') AND age IS NOT NULL
"""


def search_phrase(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with 'quiet' immediately followed by 'lantern', and how often."""
    d = tdocs(spark, folder).select("doc_id", phrase_count("content", PHRASE).cast("long").alias("occurrences"))
    return d.where(F.col("occurrences") > 0)


SEARCH_PHRASE_SQL = f"""
WITH t AS (SELECT doc_id, {_TOK.format(f='content')} AS tok FROM search_docs WHERE content IS NOT NULL),
o AS (SELECT doc_id, (SELECT count(*) FROM range(1, len(tok)) r(i) WHERE tok[i] = 'quiet' AND tok[i + 1] = 'lantern')
             AS occurrences FROM t)
SELECT doc_id, occurrences FROM o WHERE occurrences > 0
"""


def search_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a title token starting with 'lan', and the smallest such token."""
    first = F.array_min(F.filter(search_tokens("title"), lambda x: x.startswith(PREFIX)))
    return docs(spark, folder).select("doc_id", first.alias("first_token")).where(F.col("first_token").isNotNull())


SEARCH_PREFIX_SQL = f"""
WITH t AS (SELECT doc_id, list_filter({_TOK.format(f='title')}, lambda x: starts_with(x, 'lan')) AS m
           FROM search_docs WHERE title IS NOT NULL)
SELECT doc_id, list_min(m) AS first_token FROM t WHERE len(m) > 0
"""


def search_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose name holds a token within two edits of 'holowey', with the smallest distance."""
    dist = F.array_min(F.transform(search_tokens("name"), lambda x: F.levenshtein(x, F.lit(FUZZY_TERM))))
    out = docs(spark, folder).select("doc_id", dist.cast("int").alias("distance"))
    return out.where(F.col("distance") <= FUZZY_EDITS)


SEARCH_FUZZY_SQL = f"""
WITH t AS (SELECT doc_id, list_min(list_transform({_TOK.format(f='name')}, lambda x: levenshtein(x, 'holowey'))) AS d
           FROM search_docs WHERE name IS NOT NULL)
SELECT doc_id, CAST(d AS INTEGER) AS distance FROM t WHERE d <= 2
"""


def search_range(spark: SparkSession, folder: str) -> DataFrame:
    lo, hi = AGE_RANGE
    return docs(spark, folder).where(F.col("age").between(lo, hi)).select("doc_id", "age")


SEARCH_RANGE_SQL = "SELECT doc_id, age FROM search_docs WHERE age BETWEEN 20 AND 30"


def search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles whose space-separated interests hold chess or rowing exactly, constant score 1."""
    hit = F.coalesce(F.arrays_overlap(space_tokens("interests"), F.array(F.lit("chess"), F.lit("rowing"))),
                     F.lit(False))
    return docs(spark, folder).where(hit).select("doc_id", F.lit(1.0).alias("score"))


SEARCH_TERMS_SQL = """
SELECT doc_id, 1.0::DOUBLE AS score FROM search_docs
WHERE list_has_any(string_split(interests, ' '), ['chess', 'rowing'])
"""


def search_highlight(spark: SparkSession, folder: str, term: str = "amber") -> DataFrame:
    """Content with every token equal to ``term`` (any case) wrapped in <em> tags."""
    d = docs(spark, folder).where(F.col("content").rlike(token_pattern(term)))
    return d.select("doc_id", highlight("content", term).alias("highlighted"))


# --- geo ---------------------------------------------------------------------------------

def located(spark: SparkSession, folder: str) -> DataFrame:
    d = docs(spark, folder)
    return d.where(F.col("location.lat").isNotNull() & F.col("location.lon").isNotNull()).select(
        "doc_id", F.col("location.lat").alias("lat"), F.col("location.lon").alias("lon"))


def geo_bounding_box(spark: SparkSession, folder: str) -> DataFrame:
    d = located(spark, folder)
    return d.where(in_box(F.col("lat"), F.col("lon"), **BOX))


GEO_BOUNDING_BOX_SQL = """
SELECT doc_id, location.lat AS lat, location.lon AS lon FROM search_docs
WHERE location.lat BETWEEN 30 AND 40 AND location.lon BETWEEN 90 AND 110
"""


def geo_polygon(spark: SparkSession, folder: str) -> DataFrame:
    d = located(spark, folder)
    return d.where(in_polygon(F.col("lat"), F.col("lon"), POLYGON))


def geo_distance(spark: SparkSession, folder: str) -> DataFrame:
    d = located(spark, folder).withColumn("distance_km", haversine_km(F.col("lat"), F.col("lon"), *CENTRE))
    return d.where(F.col("distance_km") <= RADIUS_KM).select("doc_id", "distance_km")


GEO_DISTANCE_SQL = """
WITH d AS (SELECT doc_id, 2 * 6371.0088 * asin(least(1, sqrt(
              pow(sin(radians(32.0 - location.lat) / 2), 2)
              + cos(radians(location.lat)) * cos(radians(32.0)) * pow(sin(radians(100.0 - location.lon) / 2), 2))))
              AS distance_km
           FROM search_docs WHERE location.lat IS NOT NULL AND location.lon IS NOT NULL)
SELECT doc_id, distance_km FROM d WHERE distance_km <= 500
"""


# --- facets -------------------------------------------------------------------------------

def facet_metrics(spark: SparkSession, folder: str) -> DataFrame:
    d = docs(spark, folder).where(F.col("age").isNotNull())
    return d.agg(F.count_distinct("age").cast("long").alias("ages_distinct"), F.min("age").alias("age_min"),
                 F.max("age").alias("age_max"), F.avg("age").alias("age_avg"),
                 F.sum("age").cast("long").alias("age_sum"))


FACET_METRICS_SQL = """
SELECT count(DISTINCT age) AS ages_distinct, min(age) AS age_min, max(age) AS age_max, avg(age) AS age_avg,
       CAST(sum(age) AS BIGINT) AS age_sum FROM search_docs WHERE age IS NOT NULL
"""


def facet_terms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    d = docs(spark, folder).where(F.col("brand").isNotNull())
    counts = d.groupBy("brand").agg(F.count(F.lit(1)).cast("long").alias("doc_count"))
    return counts.orderBy(F.col("doc_count").desc(), F.col("brand").asc()).limit(k)


FACET_TERMS_SQL = """
SELECT brand, count(*) AS doc_count FROM search_docs WHERE brand IS NOT NULL GROUP BY brand
ORDER BY doc_count DESC, brand COLLATE "binary" LIMIT 10
"""


def facet_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of several named, possibly overlapping filters in one pass."""
    filters = {
        "blog": F.col("doc_type") == "blog",
        "has_location": F.col("location").isNotNull(),
        "mentions_amber": holds("content", "amber"),
    }
    row = tdocs(spark, folder).agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in filters.items()])
    return row.unpivot([], list(filters), "filter", "doc_count").select("filter", F.col("doc_count").cast("long"))


FACET_FILTERS_SQL = f"""
SELECT 'blog' AS filter, count(*) FILTER (WHERE doc_type = 'blog') AS doc_count FROM search_docs
UNION ALL SELECT 'has_location', count(*) FILTER (WHERE location IS NOT NULL) FROM search_docs
UNION ALL SELECT 'mentions_amber', count(*) FILTER (WHERE list_contains({_TOK.format(f='content')}, 'amber'))
FROM search_docs
"""


def facet_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles per age range; ranges may overlap, so each is its own count."""
    def inside(lo, hi):
        c = F.lit(True)
        if lo is not None:
            c = c & (F.col("age") >= lo)
        if hi is not None:
            c = c & (F.col("age") < hi)
        return c & F.col("age").isNotNull()
    row = docs(spark, folder).agg(*[F.count_if(inside(lo, hi)).alias(k) for k, lo, hi in AGE_RANGES])
    return row.unpivot([], [k for k, _, _ in AGE_RANGES], "range_key", "doc_count").select(
        "range_key", F.col("doc_count").cast("long"))


FACET_RANGES_SQL = """
SELECT '*-20' AS range_key, count(*) FILTER (WHERE age < 20) AS doc_count FROM search_docs
UNION ALL SELECT '20-40', count(*) FILTER (WHERE age >= 20 AND age < 40) FROM search_docs
UNION ALL SELECT '30-50', count(*) FILTER (WHERE age >= 30 AND age < 50) FROM search_docs
UNION ALL SELECT '50-*', count(*) FILTER (WHERE age >= 50) FROM search_docs
"""


def facet_missing(spark: SparkSession, folder: str) -> DataFrame:
    row = docs(spark, folder).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in MISSING_FIELDS])
    return row.unpivot([], MISSING_FIELDS, "field", "missing").select("field", F.col("missing").cast("long"))


FACET_MISSING_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS field, count(*) FILTER (WHERE {c} IS NULL) AS missing FROM search_docs" for c in MISSING_FIELDS)


# --- document reads and mutations ---------------------------------------------------------

def get_by_ids(index: DataFrame, ids: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Documents whose id is listed (a semi join); missing and repeated ids add nothing."""
    return index.join(ids.select(F.col(key)).distinct(), key, "left_semi").select(key, *fields)


def doc_get_by_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch by an id list: every id divisible by 97, plus the absent ids 0 and -1."""
    d = docs(spark, folder)
    listed = d.select("doc_id").where(F.col("doc_id") % 97 == 0).unionByName(
        spark.createDataFrame([(0,), (-1,)], "doc_id long"))
    return get_by_ids(d, listed, "doc_id", ["doc_type", "title"])


DOC_GET_BY_IDS_SQL = "SELECT doc_id, doc_type, title FROM search_docs WHERE doc_id % 97 = 0"


def docs_page(spark: SparkSession, folder: str, start: int = PAGE_FROM, size: int = PAGE_SIZE) -> DataFrame:
    """One page of a match-all scan in doc_id order: positions ``start + 1`` to ``start + size``.

    ``offset`` plus ``limit`` after a sort is a bounded top-k per partition,
    so only ``start + size`` rows per partition reach the final step.
    """
    page = docs(spark, folder).select("doc_id", "doc_type", "title").orderBy("doc_id").offset(start).limit(size)
    return page.select((F.row_number().over(Window.orderBy("doc_id")) + start).cast("long").alias("position"),
                       "doc_id", "doc_type", "title")


DOCS_PAGE_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY doc_id) AS position, doc_id, doc_type, title FROM search_docs)
WHERE position BETWEEN 21 AND 30
"""


def scroll_batches(spark: SparkSession, folder: str, size: int = SCROLL_BATCH) -> DataFrame:
    blogs = docs(spark, folder).where(F.col("doc_type") == "blog").select("doc_id", "title")
    numbered = row_index(blogs, ["doc_id"], F.floor(F.col("doc_id") / (1 << 16)).cast("long"), name="_n")
    return numbered.select("doc_id", F.floor((F.col("_n") - 1) / size).cast("long").alias("batch_no"), "title")


def docs_scroll_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every blog in numbered batches of 100 by doc_id, each batch written as its own output folder."""
    path = work_path(spark, "scroll")
    scroll_batches(spark, folder).repartition("batch_no").write.partitionBy("batch_no").parquet(path)
    return spark.read.parquet(path).select("doc_id", F.col("batch_no").cast("long"), "title")


DOCS_SCROLL_EXPORT_SQL = """
SELECT doc_id, (row_number() OVER (ORDER BY doc_id) - 1) // 100 AS batch_no, title
FROM search_docs WHERE doc_type = 'blog'
"""


def doc_delete_by_query(spark: SparkSession, folder: str) -> DataFrame:
    """Documents left after deleting blogs whose content holds the token glacier."""
    return delete_by_query(spark, folder)[0]


def delete_by_query(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """(remaining documents, number deleted)."""
    d = tdocs(spark, folder)
    doomed = (F.col("doc_type") == "blog") & holds("content", "glacier")
    deleted = d.where(doomed).count()
    return d.where(~doomed).select("doc_id", "doc_type"), deleted


DOC_DELETE_BY_QUERY_SQL = f"""
SELECT doc_id, doc_type FROM search_docs
WHERE NOT (doc_type = 'blog' AND COALESCE(list_contains({_TOK.format(f='content')}, 'glacier'), false))
"""


def text_line_documents(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "text_shards").where(F.col("line") != "")
    return lines.select(F.col("line_id").alias("doc_id"), F.lit("blog").alias("doc_type"), F.col("line").alias("content"))


def doc_index_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-empty text line indexed as a blog (replacing any document with its id), as a new snapshot."""
    index = docs(spark, folder)
    snapshot = replace_documents(index, text_line_documents(spark, folder), "doc_id")
    path = work_path(spark, "index-snapshot")
    snapshot.write.parquet(path)
    return spark.read.parquet(path).select("doc_id", "doc_type", "title", "content")


DOC_INDEX_TEXT_LINES_SQL = """
WITH n AS (SELECT line_id AS doc_id, 'blog' AS doc_type, CAST(NULL AS VARCHAR) AS title, line AS content
           FROM text_shards WHERE line <> '')
SELECT * FROM n
UNION ALL
SELECT doc_id, doc_type, title, content FROM search_docs WHERE doc_id NOT IN (SELECT doc_id FROM n)
"""


def doc_patch_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Content patches from text lines; a missing id is created as a blog titled by its shard, unpatched."""
    index = docs(spark, folder)
    lines = read_table(spark, folder, "text_shards")
    patches = lines.select(F.col("line_id").alias("doc_id"), F.col("line").alias("content"))
    inserts = lines.select(F.col("line_id").alias("doc_id"), F.lit("blog").alias("doc_type"),
                           F.col("shard").alias("title"))
    out = patch_documents(index, patches, "doc_id", inserts)
    return out.select("doc_id", "doc_type", "title", "content")


DOC_PATCH_UPSERT_SQL = """
SELECT d.doc_id, d.doc_type, d.title, CASE WHEN t.line_id IS NOT NULL THEN t.line ELSE d.content END AS content
FROM search_docs d LEFT JOIN text_shards t ON d.doc_id = t.line_id
UNION ALL
SELECT line_id, 'blog', shard, NULL FROM text_shards WHERE line_id NOT IN (SELECT doc_id FROM search_docs)
"""


def bulk_apply(index: DataFrame, actions: DataFrame) -> DataFrame:
    """The index after an ordered mix of index, update and delete actions (see ``apply_actions``)."""
    return apply_actions(index.select("doc_id", "doc_type", "title", "content"), actions, "doc_id", "seq")
