"""Splitting text into pre-tokens, the pieces that byte-level BPE encodes one by one."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any

import regex

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The folder or file of a vocabulary is an argument everywhere; this variable names the default folder.
FOLDER_VARIABLE = "TOKENIZER_DIR"

_split = regex.compile(PATTERN).findall
_odd_space = re.compile(r" (?:\s|\Z)").search
_before_word = re.compile(r" (?=\S)").split

CACHED_WORDS = 600_000
CACHED_PRETOKENS = 50_000
CACHED_LENGTH = 64


def split(text: str) -> list[str]:
    return _split(text)


class Cache(dict):
    """What ``compute`` returns for a string, computed once; it starts afresh when full, which bounds its memory."""

    def __init__(self, compute: Callable[[str], Any], entries: int = CACHED_WORDS):
        super().__init__()
        self.compute, self.entries = compute, entries

    def __missing__(self, key: str) -> Any:
        value = self.compute(key)
        if len(key) <= CACHED_LENGTH:
            if len(self) >= self.entries:
                self.clear()
            self[key] = value
        return value


class WordEncoder:
    """Encodes texts by their words, as words recur far more often than they are new.

    ``PATTERN`` always starts a pre-token at a space that a non-space follows, so a text can be cut
    there and its parts be encoded apart.  A word of letters is one pre-token with the space before it
    and needs no splitting.  ``encode`` gives the value of one pre-token, and ``join`` that of several
    from theirs.
    """

    def __init__(self, encode: Callable[[str], Any], join: Callable[[Iterable], Any]):
        self.pretokens, self.join = Cache(encode, CACHED_PRETOKENS), join
        self.words = Cache(lambda word: encode(" " + word) if word.isalpha() else self._encode(" " + word))

    def _value(self, pretoken: str) -> Any:
        if pretoken[0] == " " and pretoken[1:].isalpha():
            return self.words[pretoken[1:]]
        return self.pretokens[pretoken]

    def _encode(self, text: str) -> Any:
        return self.join(map(self._value, split(text)))

    def parts(self, text: str) -> Iterator:
        """The values of the text's parts, in order."""
        first, *words = _before_word(text) if _odd_space(text) else text.split(" ")
        return chain((self._encode(first),), map(self.words.__getitem__, words))
