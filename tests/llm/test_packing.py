"""Packed sequences: every id once, within all limits, and the same ids as the reference tokenizer."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from retailcycle.llm.packing import Limits, pack_sequences


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts() -> list[str | None]:
    rng = random.Random(1)
    parts = ["a", "I'll", "don't", " ", "  ", "\n", "\t", "\r\n", "é", "日本", " ", "12", "!?", "👍", "\x00", "\x1c", "\x85", " ", "<|endoftext|>", "x", "Z"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(600)]
    return [None, "", " ", "word " * 5000, "long" * 3000, *mixed]


def test_ids_round_trip_within_limits(spark, ranks, tokenizer):
    texts = dict(enumerate(odd_texts()))
    docs = spark.createDataFrame([(k, t, 5) for k, t in texts.items()], "doc_id long, text string, length int")
    limits = Limits(tokens=256, segments=9, loss_tokens=200)
    rows = pack_sequences(docs.repartition(3), ranks, limits, waiting=64).collect()
    pieces: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    for key, text in texts.items():
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[key], key=lambda row: row.start)
        assert [i for row in own for i in np.frombuffer(row.ids, "<u4").tolist()] == expected, repr(text)[:80]
        assert {row.doc_tokens for row in own} == {len(expected)}
        assert [row.start for row in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
    for members in sequences.values():
        members.sort(key=lambda row: row.offset)
        assert [row.offset for row in members] == [sum(r.length for r in members[:i]) for i in range(len(members))]
        assert sum(row.length for row in members) <= limits.tokens and len(members) <= limits.segments
        assert sum(row.loss_tokens for row in members) <= limits.loss_tokens


def test_little_padding(spark, ranks):
    docs = spark.createDataFrame([(k, "some words of text " * (k % 90)) for k in range(3000)], "doc_id long, text string")
    rows = pack_sequences(docs.coalesce(1), ranks).collect()
    used = sum(row.length for row in rows)
    assert used / (1024 * len({row.sequence_id for row in rows})) > 0.98


def test_prompts_bear_no_loss_and_empty_table(spark, ranks):
    docs = spark.createDataFrame([(1, "question one", "answer"), (None, None, None)], "doc_id long, prompt string, text string")
    rows = {row.doc_id: row for row in pack_sequences(docs, ranks).collect()}
    assert (rows[1].length, rows[1].loss_tokens) == (4, 2)
    assert (rows[None].length, rows[None].loss_tokens) == (1, 0)
    assert pack_sequences(docs.limit(0), ranks).count() == 0
