"""Spelling variants: words one edit apart, each led to the far more frequent form it was probably meant to be.

One edit changes the count of each letter by one at most, and all counts together by two: by one if a
letter is inserted or deleted, by two if it is replaced.  The same holds for the letters in the first half
of a word.  So the words near a given one lie in a small box around its letter counts.  K-d trees over
those counts, one per word length, give the words in a box without comparing all, and the order of the
letters then decides.

The upper levels of each tree cut the words of a length into leaves that fit into a task.  They are learnt
from a bounded sample and hold all words.  A word is looked for in every leaf that its box touches, so no pair is
missed however the cuts fall.

Words are runs of the letters A-Z and U+00C0 to U+00FF; only A-Z are lower-cased.  A null or empty text has none,
texts count as often as they are repeated, and an empty table gives no words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.spread import stored

SHORTEST = 7
RUN = re.compile(f"[A-Za-z\u00C0-\u00FF]{{{SHORTEST},}}")
LEAST_COUNT = 2
FORM_FACTOR = 10

# A leaf holds words of about this many letters in all, and the cuts are learnt from about this many words.
LEAF_LETTERS = 250_000
SAMPLED_WORDS = 400_000

# Within a task, a box is divided further until it holds this many words; each of them is compared with all that look
# into the box, a block of them at a time.
BOX_WORDS = 64
BLOCK = 20_000

# Letters are counted in this many classes: a to z have one each, which accented letters share.
CLASSES = 32

# What an edit can still do to the counts of one part of a word: raise or lower one of any letter, or nothing.
ANY, NONE = -1, -2

PAIR = "word string, near string, near_n long"


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each ``word`` of the texts that is long enough and recurs, with ``n``, its occurrences.

    Words are counted within each batch of texts first, so that a frequent word is one row of a batch.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for value in batch.column(0):
                # Bytes have only A-Z lower-cased.
                counts.update(RUN.findall((value.as_py() or "").encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select(text).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def letters_of(words: Sequence[str]) -> np.ndarray:
    """The letters of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray, half: int) -> np.ndarray:
    """How often each class of letters occurs in every word, and then how often in its first ``half`` letters."""
    rows, length = np.arange(len(letters)), letters.shape[1]
    counts = np.zeros((len(letters), 2 * CLASSES), np.min_scalar_type(-length - 2))
    for place in range(length):
        if place == half:
            counts[:, CLASSES:] = counts[:, :CLASSES]
        counts[rows, letters[:, place] % CLASSES] += 1
    return counts


def count_codes(counts: np.ndarray) -> np.ndarray:
    """The letter counts of whole words in 64 bits, two for each class.

    Counts are taken modulo 4 in Gray code, so one letter more or less changes one bit, and codes never differ in
    more bits than counts are apart.
    """
    low = (counts[:, :CLASSES] & 3).astype(np.uint64)
    return ((low ^ (low >> np.uint64(1))) << np.arange(0, 2 * CLASSES, 2, np.uint64)).sum(axis=1)


class Tree:
    """A k-d tree that divides points at the middle of their most varied dimension until few are left."""

    def __init__(self, points: np.ndarray, most: float, first: int = 0):
        self.first, self.leaves, self.dimension = first, 1, None
        if len(points) <= most or not np.ptp(points, axis=0).any():
            return
        self.dimension = int(points.var(axis=0).argmax())
        values = points[:, self.dimension]
        self.cut = min(int(np.median(values)), int(values.max()) - 1)
        self.low = Tree(points[values <= self.cut], most, first)
        self.high = Tree(points[values > self.cut], most, first + self.low.leaves)
        self.leaves = self.low.leaves + self.high.leaves

    def reached(self, points: np.ndarray, rows: np.ndarray, edits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves that hold ``rows`` of the points, or could hold them after one edit, with those rows.

        ``edits`` has four columns: the letter that the edit adds to a whole word and the one that it takes away,
        and the same for the first half.  Each is a dimension once a cut has been crossed on its account.
        """
        if not len(rows):
            return
        if self.dimension is None:
            yield self.first, rows
            return
        part = 2 * (self.dimension >= CLASSES)
        added, taken = edits[:, part], edits[:, part + 1]
        values = points[rows, self.dimension].astype(np.int32) + (added == self.dimension) - (taken == self.dimension)
        for side, stays, crosses, change in ((self.low, values <= self.cut, (values == self.cut + 1) & (taken == ANY), part + 1),
                                             (self.high, values > self.cut, (values == self.cut) & (added == ANY), part)):
            there = stays | crosses
            changed = edits.copy()
            changed[crosses, change] = self.dimension
            yield from side.reached(points, rows[there], changed[there])


def edits_to(count: int, *kinds: int) -> np.ndarray:
    return np.tile(np.array(kinds, np.int8), (count, 1))


def stored_in(tree: Tree, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the points in it."""
    return tree.reached(points, np.arange(len(points)), edits_to(len(points), NONE, NONE, NONE, NONE))


def looked_up_in(tree: Tree, points: np.ndarray, longer: bool) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the points whose near words may be in it; ``longer`` ones have one letter more."""
    edits = edits_to(len(points), ANY, NONE if longer else ANY, ANY, ANY)
    return tree.reached(points, np.arange(len(points)), edits)


def one_edit_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each word becomes the other beside it by replacing a letter or, if that is longer, inserting one."""
    if words.shape[1] == others.shape[1]:
        return (words != others).sum(axis=1) == 1
    alike = np.logical_and.accumulate(words == others[:, :-1], axis=1).sum(axis=1)
    alike_from_end = np.logical_and.accumulate((words == others[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return alike + alike_from_end >= words.shape[1]


def near_pairs(words: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``words`` and of ``others`` that are one edit apart; all ``others`` have one length, and all words
    have that or one letter less."""
    other_letters = letters_of(others)
    length = other_letters.shape[1]
    other_points = letter_counts(other_letters, length // 2)
    tree = Tree(other_points, BOX_WORDS)
    boxes, other_codes = dict(stored_in(tree, other_points)), count_codes(other_points)
    for start in range(0, len(words), BLOCK):
        letters = letters_of(words[start:start + BLOCK])
        points = letter_counts(letters, length // 2).astype(other_points.dtype)
        codes, longer = count_codes(points), letters.shape[1] < length
        for leaf, rows in looked_up_in(tree, points, longer):
            held = boxes[leaf]
            step = max(1, BLOCK * BOX_WORDS // len(held))
            for part in (rows[n:n + step] for n in range(0, len(rows), step)):
                apart = np.bitwise_count(codes[part, None] ^ other_codes[None, held])
                at, other = np.nonzero(apart <= (1 if longer else 2))
                near = one_edit_apart(letters[part[at]], other_letters[held[other]])
                yield start + part[at[near]], held[other[near]]


def learn_trees(words: DataFrame) -> dict[int, Tree]:
    """A tree for each length whose words need more than one leaf, learnt from a sample."""
    sizes = words.groupBy(F.length("word").alias("size")).agg(F.count("*").alias("words"))
    large = [r["size"] for r in sizes.where(F.col("size") * F.col("words") > LEAF_LETTERS).collect()]
    if not large:
        return {}
    share = min(1.0, SAMPLED_WORDS / words.count())
    sample = words.where(F.length("word").isin(large)).sample(share, 1).select("word").toPandas()["word"]
    return {size: Tree(letter_counts(letters_of(same), size // 2), max(1, LEAF_LETTERS / size * share))
            for size, same in sample.groupby(sample.str.len())}


def place_words(words: pd.Series, trees: dict[int, Tree]) -> pd.Series:
    """For each word the leaf that holds it, and those in which it is looked up, as (length, leaf, holds)."""
    places = [[] for _ in range(len(words))]
    for size, same in words.reset_index(drop=True).groupby(words.str.len().to_numpy()):
        letters, rows = letters_of(same), same.index.to_numpy()
        for length in (size, size + 1):
            tree = trees.get(length)
            if tree is None:
                found = [(0, np.arange(len(rows)))]
                holding = dict(found)
            else:
                points = letter_counts(letters, length // 2)
                found, holding = looked_up_in(tree, points, length > size), dict(stored_in(tree, points))
            for leaf, at in found:
                held = np.isin(at, holding.get(leaf, ())) if length == size else np.zeros(len(at), bool)
                for row, holds in zip(rows[at].tolist(), held.tolist()):
                    places[row].append((length, leaf, holds))
    return pd.Series(places)


def near_words(words: DataFrame) -> DataFrame:
    """Every word of ``words`` (word, n) with each near word and how often that one occurs."""
    trees = learn_trees(words)

    @F.pandas_udf("array<struct<length: int, leaf: int, holds: boolean>>")
    def places(batch: pd.Series) -> pd.Series:
        return place_words(batch, trees)

    def search(leaf: pa.Table) -> pa.Table:
        names = np.array(leaf["word"].to_pylist(), object)
        counts, holds, length = leaf["n"].to_numpy(), leaf["holds"].to_numpy(), leaf["length"][0].as_py()
        sizes = np.fromiter(map(len, names), np.int64, len(names))
        theirs, their_n, pairs = names[holds], counts[holds], [(names[:0], names[:0], counts[:0])]
        for size in {length - 1, length} if len(theirs) else ():
            ours, our_n = names[sizes == size], counts[sizes == size]
            for at, other in near_pairs(ours, theirs):
                pairs.append((ours[at], theirs[other], their_n[other]))
                if size < length:
                    pairs.append((theirs[other], ours[at], our_n[at]))
        return pa.table([pa.array(np.concatenate(column), kind) for column, kind in
                         zip(zip(*pairs), (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])

    placed = words.select("word", "n", F.explode(places("word")).alias("place")).select("word", "n", "place.*")
    return placed.groupBy("length", "leaf").applyInArrow(search, PAIR)


def follow_forms(forms: DataFrame, steps: int) -> DataFrame:
    """For each word with a ``form`` the last one, ``root``, that up to ``steps`` forms after each other lead to."""
    roots, followed = forms.select("word", F.col("form").alias("root")), 1
    while followed < steps:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
        followed *= 2
    return roots


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """All words of the texts that recur, each with its ``form`` and ``root``.

    The form is the most frequent near word, if that occurs ``FORM_FACTOR`` times as often or more; the root is where
    following forms ends.  Also given are the word's count ``n``, its number of near words and the form's count.
    """
    words = stored(count_words(docs, text))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.less")
    is_form = form_n >= FORM_FACTOR * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, form_n).alias("form_n")))
    most = words.agg(F.max("n")).first()[0] or 1
    roots = follow_forms(formed.where("form is not null"), int(log10(most)))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                     "n", "n_near", "form_n")
