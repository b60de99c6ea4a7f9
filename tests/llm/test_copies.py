"""Exact and near copies against brute force."""

import os
import random

import pytest

from riverbed.llm import exact_copies, simhash
from riverbed.llm.components import components
from tests.compare import assert_same, duck


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_exact_copies_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = duck(folder)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(folder, 'documents.parquet')}')")
    assert_same(exact_copies.exact_copies(spark, folder), con, exact_copies.EXACT_COPIES_SQL)


def test_a_full_filter_changes_no_result(spark, odd_documents, monkeypatch):
    whole = sorted(map(str, exact_copies.copy_groups(odd_documents).collect()))
    monkeypatch.setattr(exact_copies, "MAX_FILTER_WORDS", 1)
    assert sorted(map(str, exact_copies.copy_groups(odd_documents).collect())) == whole


def test_odd_documents_keep_one_of_each(odd_documents, no_documents):
    groups = exact_copies.copy_groups(odd_documents).collect()
    assert len(groups) == odd_documents.count()
    kept = [r["text_sha256"] for r in groups if r["kept"]]
    assert len(kept) == len(set(kept)) == len({r["text_sha256"] for r in groups})
    left = exact_copies.drop_exact_copies(odd_documents)
    assert left.columns == odd_documents.columns and left.count() == len(kept)
    assert exact_copies.copy_groups(no_documents).count() == exact_copies.drop_exact_copies(no_documents).count() == 0


def brute_force_roots(prints, linked):
    roots = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if linked(a, b) and roots[b] < roots[a]:
                    roots[a], changed = roots[b], True
    return roots


def test_fingerprint_links_match_brute_force(spark):
    draw = random.Random(11)
    prints = {draw.getrandbits(64) - (1 << 63) for _ in range(20)}
    for start in list(prints):
        for _ in range(6):
            for _ in range(draw.randint(1, 5)):
                start ^= 1 << draw.randint(0, 62)
            prints.add(start)
    prints = sorted(prints)
    found = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"))
    roots = {p: p for p in prints} | {r["node"]: r["root"] for r in found.collect()}
    assert roots == brute_force_roots(prints, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4)


def test_components_of_chains_and_stars(spark):
    links = [(n + 1, n) for n in range(40)] + [(100 + n, 50) for n in range(1, 30)] + [(60, 55), (60, 55)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert found == {n: 0 for n in range(1, 41)} | {100 + n: 50 for n in range(1, 30)} | {60: 55}


def test_near_copies_without_ids_go(spark):
    texts = ["one small text of words", "ONE small text of words", "quite another line about rivers and beds"]
    for ids in ([None] * 3, [7] * 3):
        docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
        left = [r["text"].lower() for r in simhash.drop_near_copies(docs).collect()]
        assert sorted(left) == [texts[0], texts[2]]


def test_near_copies_of_odd_documents(odd_documents, no_documents):
    groups = simhash.near_copy_groups(odd_documents).collect()
    assert len(groups) == odd_documents.count()
    assert {r["component_id"] for r in groups if r["print"] == 0} == {3}
    assert {r["component_id"] for r in groups if r["doc_id"] in (1, 2)} == {1}
    assert sum(r["stays"] for r in groups) == len({r["component_id"] for r in groups})
    assert simhash.drop_near_copies(odd_documents).columns == odd_documents.columns
    assert simhash.near_copy_groups(no_documents).count() == simhash.drop_near_copies(no_documents).count() == 0
