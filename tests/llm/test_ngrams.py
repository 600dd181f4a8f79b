"""Language-model scores: exact unigram part by definition, count filter by brute force, held-out gain."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from retailcycle.llm import ngrams
from retailcycle.llm.ngrams import CountFilter, build_filter, score_texts


def tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]


@pytest.mark.parametrize("common_words", [5, 1 << 20])
def test_exact_part_follows_the_definition(spark, common_words):
    rng = random.Random(1)
    texts = {i: " ".join(f"W{int(rng.paretovariate(0.6)) % 500}" for _ in range(rng.randint(0, 50))) for i in range(300)}
    texts |= {300: None, 301: "", 302: "É é Ab aB\x0bx\x1cy", 303: "w1 " * 4000}
    docs = spark.createDataFrame([(k, t, k % 5 == 0, 0.0) for k, t in texts.items()], "doc_id long, text string, held_out boolean, score double")
    trained = Counter(token for key, text in texts.items() if key % 5 for token in tokens(text))
    n, v = trained.total(), len(trained)
    found = score_texts(docs.repartition(3), common_words=common_words).collect()
    assert len(found) == len(texts)
    for row in found:
        own = tokens(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in trained for t in own), n)
        assert row.base_score == pytest.approx(sum(math.log10((trained[t] + 1) / (n + v + 1)) for t in own))
        assert row.held_out == (row.doc_id % 5 == 0) and -math.inf < row.score < 0


def test_filter_returns_counts_within_their_level(spark):
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 1 << 63, 20_000).astype(np.uint64)
    counts = np.minimum(rng.zipf(1.6, len(keys)), 10**9)
    frame = spark.createDataFrame([(int(k), int(c)) for k, c in zip(keys, counts)], "key long, n long")
    held = build_filter(frame, 1 << 20)
    estimates = held.counts(keys)
    assert (estimates >= counts / 1.5).all()
    assert np.mean(estimates <= counts * 1.5) > 0.95
    assert np.mean(held.counts(rng.integers(0, 1 << 63, 20_000).astype(np.uint64)) > 0) < 0.05
    assert CountFilter(np.full((1, 8), 255, np.uint8)).counts(keys[:3]).min() > 0


def test_model_beats_single_words_on_held_out_text_with_order(spark):
    rng = random.Random(7)
    phrases = [" ".join(f"p{i}x{j}" for j in range(6)) for i in range(200)]
    rows = [(i, " ".join(rng.choices(phrases, k=20)), i % 4 == 0) for i in range(400)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), prior=4.0).filter("held_out").collect()
    assert sum(row.score for row in found) > 0.6 * sum(row.base_score for row in found)


def test_pairs_seen_once_count(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(0, " ".join(words), False), (1, " ".join(words), True), (2, " ".join(reversed(words)), True)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), prior=1.0).collect()
    scores = {row.doc_id: row.score for row in found}
    assert scores[1] > scores[2] + 30


def test_filter_sent_in_parts_scores_alike(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "SEGMENT_ENTRIES", 1000)
    rng = random.Random(9)
    rows = [(i, None if i == 3 else " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40)), i % 4 == 0) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    whole, parts = (sorted(map(tuple, score_texts(docs, prior=4.0, most_bytes=most).collect())) for most in (1 << 20, 1000))
    assert whole == parts


def test_nothing_to_learn_from_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", True), (1, "a b", True)], "doc_id long, text string, held_out boolean")
    assert [(r.n_known, r.base_score) for r in score_texts(docs).collect()] == [(0, 0.0)] * 2
    assert score_texts(docs.limit(0)).count() == 0
