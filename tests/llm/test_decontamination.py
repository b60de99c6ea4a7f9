"""Benchmark passages against a brute force over small made-up texts."""

import random
import re

import pytest

from riverbed.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PARTS = ["a", "ab", "the", "river", "Ünder", "été", "中文", "x" * 40, "9", "of"]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def brute_force(texts, items):
    """(words, words hit, item ids) of each text, by comparing every window with every place."""
    found = []
    for text in texts:
        words, hit, ids = WORD.findall(lower(text)), set(), set()
        for item, item_text in items:
            own = WORD.findall(lower(item_text))
            size = min(10, len(own))
            for window in {tuple(own[n:n + size]) for n in range(len(own) - size + 1)} - {()}:
                for at in range(len(words) - size + 1):
                    if tuple(words[at:at + size]) == window and item is not None:
                        hit.update(range(at, at + size))
                        ids.add(str(item))
        found.append((len(words), len(hit), sorted(ids)))
    return found


def made_up(draw, length):
    return "".join(draw.choice(PARTS) + draw.choice([" ", " ", ", ", "\n", "-"]) for _ in range(length))


@pytest.fixture(scope="module")
def made_up_rows():
    """Texts and items made up for the test: long, short, empty, null and repeated ones, and shared passages."""
    draw = random.Random(5)
    items = [(n % 25, made_up(draw, draw.choice([3, 9, 10, 11, 30]))) for n in range(30)]
    items += [(100, None), (101, " .,"), (None, "the river of the river"), (102, "XXX yyy"), (103, items[0][1])]
    texts = [None, "", "...", "xxx YYY", "xxx yyyy", made_up(draw, 5000) + items[3][1]]
    for _ in range(150):
        passage = draw.choice(items[:30])[1]
        cut = draw.randint(0, 12)
        texts.append(made_up(draw, draw.randint(0, 12)) + passage.upper()[cut:] + made_up(draw, draw.randint(0, 12)))
    return texts + texts[-3:], items


@pytest.mark.parametrize("block", [4 << 20, 200])
def test_passages_match_brute_force(spark, made_up_rows, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    texts, items = made_up_rows
    items = items if block > 1000 else items[:4] + items[-3:]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, found string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.searched(docs, benchmark).orderBy("document.doc_id").collect()
    want = brute_force(texts, items)
    assert [(r.found.n_words, r.found.n_hit, r.found["items"]) for r in rows] == want
    assert all(sum(s.stop - s.start for s in r.found.spans) == r.found.n_hit for r in rows)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [n for n, (_, hit, _) in enumerate(want) if not hit]


def test_long_items_are_cut_without_losing_windows(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 7)
    item = " ".join(f"w{n}" for n in range(45))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(n, " ".join(f"w{m}" for m in range(n, n + 10))) for n in range(40)], "doc_id long, text string")
    hit = [r.document.doc_id for r in decontamination.searched(docs, benchmark).where("found.n_hit = 10").collect()]
    assert sorted(hit) == list(range(36))


def test_odd_documents(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, "small TEXT of"), (2, "word29998 word29999")], "item_id long, text string")
    rows = decontamination.searched(odd_documents, benchmark).where("found.n_hit > 0").collect()
    assert sorted((r.document.doc_id, r.found.n_hit) for r in rows) == [(1, 3), (2, 3), (5, 2), (6, 2)]
    assert decontamination.searched(no_documents, benchmark).count() == 0
    assert decontamination.drop_contaminated(odd_documents, benchmark.limit(0)).count() == odd_documents.count()
