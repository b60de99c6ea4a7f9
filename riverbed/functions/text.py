"""Text cleaning and tokenization as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around names: the ASCII white space characters
# (space, tab, newline, carriage return, form feed, vertical tab) and the
# ideographic space U+3000.
WHITE_SPACE_CLASS = "[ \\t\\n\\r\\f\\u000B\\u3000]"

# A token character for search: any Unicode letter or decimal digit.
NOT_LETTER_OR_DIGIT = "[^\\p{L}\\p{Nd}]+"

# Word characters of a \W split: ASCII letters, ASCII digits and underscore.
NOT_ASCII_WORD = "[^A-Za-z0-9_]+"

# Runs of white space between words.
WHITE_SPACE_RUN = "[ \\t\\n\\r\\f\\u000B]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space, including tabs and U+3000."""
    pattern = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
    return F.regexp_replace(_col(c), pattern, "")


def clean_name(c) -> Column:
    """Stripped text, with an empty result read as missing."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def split_tokens(c, pattern: str) -> Column:
    """Split on a regex and drop empty pieces."""
    return F.filter(F.split(_col(c), pattern), lambda x: x != "")


def whitespace_tokens(c) -> Column:
    return split_tokens(c, WHITE_SPACE_RUN)


def space_tokens(c) -> Column:
    """Split on the single space character, dropping empty pieces."""
    return split_tokens(c, " ")


def search_tokens(c) -> Column:
    """Lower-cased maximal runs of letters and digits."""
    return split_tokens(F.lower(_col(c)), NOT_LETTER_OR_DIGIT)


def holds_token(tokens: Column, token: str) -> Column:
    return F.array_contains(tokens, token)


def count_token(tokens: Column, token: str) -> Column:
    return F.size(F.filter(tokens, lambda x: x == token))
