"""Byte-pair token ids of texts, from a public vocabulary given as a file of ranks."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import tiktoken

RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space between other white space: cutting the text there would split a token.
_WIDE_GAP = re.compile(r"\s (?:\s|\Z)")


class Encoder(dict):
    """Encodes texts and remembers the ids of the words it has met, up to a fixed number.

    No token crosses from a word into the space after it, so a text cut before
    its spaces has the same ids as the whole.
    """

    def __init__(self, folder: str, remembered: int = 150_000):
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self._remembered = remembered
        self._marks = {mark: self._encode(mark) for mark in ".,;:!?"}

    def _encode(self, text: str) -> bytes:
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        # A mark after a letter is a token of its own, so its word need not be met again with it.
        if word[-1:] in self._marks and word[:-1].isalpha():
            return self[word[:-1]] + self._marks[word[-1]]
        ids = self._encode(" " + word)
        if len(self) < self._remembered and len(word) < 40:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The text's token ids as unsigned 32-bit integers in the machine's byte order."""
        if END_OF_TEXT in text:
            return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()
        if _WIDE_GAP.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder(folder: str) -> Encoder:
    """The process's encoder: tasks of one Python worker share what it remembers."""
    return Encoder(folder)
