"""Byte-level BPE and token counts against the tokenizer libraries, and edits against fresh encodings."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from riverbed.llm import prefix_bpe, token_counts
from riverbed.llm.pretokens import PATTERN

PIECES = ["a", "b", "th", "e", " ", "  ", "\n", "'", "'s", "'re", "1", "23", "=", "==", "é", "ß", "中", "🙂", "　", "\x1c",
          "<|endoftext|>", "ing", " the", "r", "l"]


def random_texts(number):
    draw = random.Random(7)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 30))) for _ in range(number)]


@pytest.fixture(scope="module")
def encoder():
    return prefix_bpe.Encoder(prefix_bpe.read_vocabulary())


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("same", pat_str=PATTERN, mergeable_ranks=encoder.vocabulary.ranks, special_tokens={})


def test_encoding_equals_the_library_and_round_trips(encoder, library):
    texts = [*random_texts(3000), "=" * 5000, "x" * 5000, ""]
    encoded = [list(encoder.encode(text)) for text in texts]
    assert encoded == list(map(library.encode_ordinary, texts))
    tokens = pa.array(encoder.vocabulary.tokens, pa.binary())
    decoded = prefix_bpe.decode_lists(pa.array(encoded, pa.list_(pa.int32())), tokens)
    assert [data.decode() for data in decoded.to_pylist()] == texts


def test_edits_and_appends_equal_a_fresh_encoding(encoder, library):
    draw = random.Random(3)
    for text in random_texts(500):
        edited = prefix_bpe.EditedText(encoder.vocabulary, text)
        for _ in range(4):
            start = draw.choice([draw.randint(0, len(text)), len(text)])
            stop, new = draw.randint(start, min(len(text), start + 4)), "".join(draw.choices(PIECES, k=draw.randint(0, 3)))
            edited.replace(start, stop, new)
            text = text[:start] + new + text[stop:]
            assert edited.ids() == library.encode_ordinary(text), text


def test_prefix_table_settles_after_an_edit(encoder):
    draw = random.Random(5)
    for _ in range(200):
        data = bytes(draw.choices(b"abthe=ing", k=300))
        table = prefix_bpe.PrefixTable(encoder.vocabulary, data)
        at = draw.randint(0, 290)
        table.replace(at, at + 3, b"the")
        table.append(b"ing")
        fresh = prefix_bpe.PrefixTable(encoder.vocabulary, data[:at] + b"the" + data[at + 3:] + b"ing")
        assert table.last == fresh.last


def test_counts_equal_the_library():
    model = token_counts.read_model()
    counter = token_counts.Counter(model, token_counts.Merges(model).whole())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    for text in [*random_texts(3000), "=" * 5000]:
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), text


def test_odd_documents(spark, odd_documents, no_documents, library):
    vocabulary, model = prefix_bpe.read_vocabulary(), token_counts.read_model()
    texts = [r["text"] or "" for r in odd_documents.collect()]
    encoded = prefix_bpe.encode_documents(odd_documents, vocabulary).collect()
    assert sorted(r["ids"] for r in encoded) == sorted(map(library.encode_ordinary, texts))
    counted = token_counts.count_tokens(odd_documents, model).collect()
    assert sorted(r["n_bytes"] for r in counted) == sorted(len(t.encode()) for t in texts)
    assert prefix_bpe.encode_documents(no_documents, vocabulary).count() == 0
    assert token_counts.count_tokens(no_documents, model).count() == 0
