"""Spelling variants against a comparison of every word with every other."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riverbed.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:n] + long[n + 1:] == short for n in range(len(long)))


def brute_force(texts):
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = {word: n for word, n in Counter(runs).items() if n >= 2 and len(word) >= 7}
    forms, rows = {}, {}
    for word in counts:
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= 10 * counts[word]:
            forms[word] = best
        rows[word] = len(others)
    found = []
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        found.append((word, forms.get(word), root, n, rows[word], counts.get(forms.get(word))))
    return sorted(found)


def made_up_texts():
    """Made-up words, each with misspelt ones that are rarer by about ten at every step."""
    draw = random.Random(8)
    texts = ["", None, "Short a b", " ".join(["ÉtÉéééé", "abc×def÷"] * 3), "a" * 5000 + " " + "a" * 5000]
    for _ in range(60):
        word = "".join(draw.choices("abcdeé", k=draw.randint(7, 12)))
        for times in (250, 22, 2):
            texts.append(" ".join([draw.choice([word, word.upper() if word.isascii() else word])] * times))
            at = draw.randint(0, len(word))
            word = word[:at] + draw.choice(["", "a", "z", "ü"]) + word[at + draw.randint(0, 1):]
    return texts


@pytest.mark.parametrize("leaf,box,block", [(250_000, 32, 20_000), (150, 2, 7)])
def test_variants_match_brute_force(spark, monkeypatch, leaf, box, block):
    monkeypatch.setattr(spelling, "LEAF_LETTERS", leaf)
    monkeypatch.setattr(spelling, "BOX_WORDS", box)
    monkeypatch.setattr(spelling, "BLOCK", block)
    texts = made_up_texts()
    docs = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n long")
    got = sorted(map(tuple, spelling.spelling_variants(docs).collect()))
    want = brute_force(texts)
    assert got == want
    assert any(root != form for _, form, root, *_ in want if form)


def test_odd_documents(odd_documents, no_documents):
    twice = odd_documents.unionByName(odd_documents.withColumn("text", F.lit("DOCUMENT document")))
    words = [tuple(r) for r in spelling.spelling_variants(twice).collect()]
    assert words == [("document", None, "document", 2 * odd_documents.count(), 0, None)]
    assert spelling.spelling_variants(no_documents).count() == 0
