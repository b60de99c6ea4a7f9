import pytest

SCHEMA = "doc_id long, text string, source string, lang string, group_size long, row long, document string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with nulls, empty and long texts, repeated rows and columns named like results."""
    long = " ".join(f"word{n}" for n in range(30_000))
    texts = [(1, "One small text of words."), (2, "one SMALL text of words."), (3, None), (4, ""), (5, long), (6, long),
             (None, "no id at all"), (7, "Straße ÄÖ straße"), (7, "Straße ÄÖ straße"), (8, "strasse äö"), (9, " \t\n ")]
    rows = [(i, t, None if n % 4 == 3 else f"s{n % 3}", "en", 9, 9, "x") for n, (i, t) in enumerate(texts)]
    rows += [(i, t, "no words", "en", 9, 9, "x") for i, t in ((10, ""), (11, None), (12, " \n"))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
