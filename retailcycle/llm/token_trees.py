"""Token counts that follow edits: only what an edit touches is encoded again."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcycle.llm.tokens import ID_BYTES, encoder

#: Characters that a leaf of a tree holds before the next place to cut.
LEAF_CHARS = 512
#: A single space between two other characters, or the end of a word before a punctuation mark: no token reaches across.
#: ``|>`` can close the end-of-text marker, which is one token.
CUT = re.compile(r"(?<=\S) (?=\S)|(?<=[^\W_])(?=[^\w\s])(?!\|>)")
TREE = "struct<chars: array<int>, tokens: array<int>>"
EDITS = "array<struct<start: int, length: int, replacement: string>>"

PERSONAL_DATA = {
    "[EMAIL]": re.compile(r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "[IP]": re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.])"),
    "[PHONE]": re.compile(r"(?<![\w.])\+?\(?\d{2,4}\)?[ -]\d{3,4}[ -]?\d{3,4}(?!\w)"),
}


def leaves_of(text: str) -> list[str]:
    """Cut a text into leaves whose tokens do not depend on their neighbours."""
    leaves, start = [], 0
    while len(text) - start > LEAF_CHARS and (cut := CUT.search(text, start + LEAF_CHARS)):
        leaves.append(text[start : cut.start()])
        start = cut.start()
    return [*leaves, text[start:]]


class TokenTree:
    """Sums of characters and tokens over the leaves of one text, as two heaps with the root at 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray) -> None:
        self.chars, self.tokens, self.first_leaf = chars, tokens, len(chars) // 2

    @classmethod
    def of(cls, text: str, count) -> TokenTree:
        leaves = leaves_of(text)
        first = 1 << (len(leaves) - 1).bit_length()
        tree = cls(np.zeros(2 * first, np.int32), np.zeros(2 * first, np.int32))
        for sums, values in ((tree.chars, map(len, leaves)), (tree.tokens, map(count, leaves))):
            sums[first : first + len(leaves)] = list(values)
            level = first
            while level > 1:
                sums[level // 2 : level] = sums[level : 2 * level].reshape(-1, 2).sum(axis=1)
                level //= 2
        return tree

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where the leaf starts."""
        node, start = 1, 0
        while node < self.first_leaf:
            node *= 2
            if place >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def set_leaf(self, node: int, chars: int, tokens: int) -> None:
        """Change one leaf and the sums above it."""
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def edit(self, text: str, start: int, length: int, replacement: str, count) -> tuple[str, int]:
        """Replace part of ``text``; returns the new text and how many characters were encoded for it.

        The touched leaves are joined into the first of them.  A neighbour is taken in where
        the edit reaches the characters that make the cut before or after a safe one.
        """
        end = start + length
        last_char = max(0, len(text) - 1)
        first, first_start = self.leaf_at(min(max(0, start - 2), last_char))
        last, last_start = self.leaf_at(min(end + 1, last_char))
        region_end = last_start + int(self.chars[last])
        region = text[first_start:start] + replacement + text[end:region_end]
        for node in range(first + 1, last + 1):
            self.set_leaf(node, 0, 0)
        self.set_leaf(first, len(region), count(region))
        return text[:start] + replacement + text[end:], len(region)


def counter(ranks_path: str):
    encode = encoder(ranks_path).encode
    return lambda text: len(encode(text)) // ID_BYTES


def with_token_tree(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``token_tree``, the segment tree of ``text``, and ``n_tokens``, the sum at its root.

    Store the column with the text; :func:`with_edited_text` brings both up to date.  Null
    texts count as empty.  Input columns with these names are replaced.
    """

    @F.pandas_udf(TREE)
    def tree(texts: pd.Series) -> pd.DataFrame:
        count = counter(ranks_path)
        trees = [TokenTree.of(text or "", count) for text in texts]
        return pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return docs.withColumn("token_tree", tree("text")).withColumn("n_tokens", F.col("token_tree.tokens")[1].cast("long"))


def with_edited_text(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Apply ``edits`` to ``text`` and ``token_tree``; adds ``encoded_chars``, how much text was encoded for it.

    Edits are ``start``, ``length`` and ``replacement``, in characters of the given text.
    They are applied from the last start to the first; one that reaches into an edit
    already made replaces what is there now.  Nulls change nothing, and a null text stays
    null unless something is inserted.
    """
    kind = "struct<text: string, chars: array<int>, tokens: array<int>, encoded_chars: bigint>"

    @F.pandas_udf(kind)
    def edited(texts: pd.Series, trees: pd.DataFrame, edits: pd.Series) -> pd.DataFrame:
        count, rows = counter(ranks_path), []
        for text, chars, tokens, changes in zip(texts, trees["chars"], trees["tokens"], edits):
            encoded, tree = 0, TokenTree(np.array(chars, np.int32), np.array(tokens, np.int32))
            changes = [c for c in (changes if changes is not None else ()) if c is not None]
            for change in sorted(changes, key=lambda c: -c["start"]):
                start = min(max(0, change["start"]), len(text or ""))
                length = min(max(0, change["length"]), len(text or "") - start)
                text, chars_now = tree.edit(text or "", start, length, change["replacement"] or "", count)
                encoded += chars_now
            rows.append((text, tree.chars, tree.tokens, encoded))
        return pd.DataFrame(rows, columns=["text", "chars", "tokens", "encoded_chars"])

    done = docs.withColumn("_edited", edited("text", "token_tree", "edits"))
    return done.withColumns({
        "text": F.col("_edited.text"),
        "token_tree": F.struct("_edited.chars", "_edited.tokens"),
        "n_tokens": F.col("_edited.tokens")[1].cast("long"),
        "encoded_chars": F.col("_edited.encoded_chars"),
    }).drop("_edited")


def personal_data_edits(text: Column | str) -> Column:
    """Edits that put a placeholder in the place of e-mail addresses, IP addresses and phone numbers."""

    def edits(value: str | None) -> list[dict]:
        found, end = [], 0
        hits = [(m.start(), m.end(), name) for name, pattern in PERSONAL_DATA.items() for m in pattern.finditer(value or "")]
        for start, stop, name in sorted(hits):
            if start >= end:
                found.append({"start": start, "length": stop - start, "replacement": name})
                end = stop
        return found

    @F.pandas_udf(EDITS)
    def all_edits(values: pd.Series) -> pd.Series:
        return pd.Series([edits(value) for value in values])

    return all_edits(text)
