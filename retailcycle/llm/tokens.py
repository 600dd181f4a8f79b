"""Byte-level BPE ids of whole texts, for use inside Spark tasks."""

from __future__ import annotations

import base64
from array import array
from functools import cache, cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How this family of vocabularies cuts a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
ID_BYTES = 4


class Encoder(dict):
    """Ids of texts as packed little-endian unsigned 32-bit integers.

    No token reaches across a single space between two words, so a text is cut there and
    each word, with its space, is encoded once and remembered.  Texts with runs of spaces
    or the end-of-text marker (which becomes its own id) are encoded whole.  Texts with about a
    million white-space characters in a row need the vocabulary's ``.json`` file beside ``ranks_path``.
    """

    remembered = 400_000
    longest_remembered = 40

    def __init__(self, ranks_path: str) -> None:
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )

        self._ranks_path = ranks_path

    @cached_property
    def _patient(self) -> Tokenizer:
        """The same vocabulary in a tokenizer that is slower but takes white space of any length."""
        return Tokenizer.from_file(self._ranks_path.removesuffix(".tiktoken") + ".json")

    def _ids(self, text: str) -> bytes:
        try:
            ids = self._encoding.encode(text, allowed_special="all")
        except ValueError:
            ids = self._patient.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(word) > self.longest_remembered:
            return self._ids(f" {word}")
        ids = array("I", self._encoding.encode_ordinary(f" {word}")).tobytes()
        if len(self) >= self.remembered:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text``, four bytes each."""
        if "  " in text or END_OF_TEXT in text:
            return self._ids(text)
        first, *words = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))


@cache
def encoder(ranks_path: str) -> Encoder:
    """The encoder of one vocabulary file, read once per Python worker."""
    return Encoder(ranks_path)
