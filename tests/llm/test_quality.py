"""Quality rules against plain Python counts and a hand-worked likelihood ratio."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from retailcycle.llm.quality import judge_quality, log_ratios, ngram_buckets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", "\n\n", "👍 é #|", "a b c d e f g h " * 3, "x " * 9, "a\x0bb\r\nc\x85d\n\n c \n c \n", "w " * 30_000]
    for _ in range(300):
        words = [rng.choice("abcdefghijkl*") for _ in range(rng.randint(0, 60))]
        texts.append("".join(w + rng.choice((" ", "  ", "\n", "\t")) for w in words + words[: rng.randint(0, 40)]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = judge_quality(docs, docs.limit(0)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == counts(texts[row.doc_id]), repr(texts[row.doc_id])[:90]
        assert row.base_failed == (found[0] < 20 or 100 * found[4] > 30 * found[0])
        assert row.score == 0 and row.kept == (not row.base_failed)


def test_log_ratios_follow_the_formula(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a c c"), (2, "a c c"), (None, None)], "doc_id long, text string")
    size = 64
    grams = {r.doc_id: r.b for r in docs.select("doc_id", ngram_buckets("text", size).alias("b")).distinct().collect()}
    assert [len(grams[key]) for key in (1, 2, None)] == [4, 6, 0]
    everything = Counter(grams[1] + 2 * grams[2])
    trusted = Counter(2 * grams[2])
    expected = [0.0] * size
    for b, n in everything.items():
        share = n / 16
        expected[b] = math.log((trusted[b] + size * share) / (12 + size) / share)
    found = log_ratios(docs, docs.filter("doc_id = 2"), size).first()[0]
    assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(found, expected, strict=True))


def test_every_trusted_document_counts(spark):
    docs = spark.range(20_500).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"))
    other = spark.createDataFrame([(-1, "else")], "doc_id long, text string")
    found = log_ratios(docs.union(other), docs, 64).first()[0]
    # Both units of "word" are trusted 20,500 times, of 41,000 in all.
    share = 20_500 / 41_002
    assert math.isclose(max(found), math.log((20_500 + 64 * share) / (41_000 + 64) / share), abs_tol=1e-12)


def test_text_unlike_the_trusted_one_is_rejected(spark):
    rng = random.Random(4)
    prose = lambda: " ".join(rng.choices([f"word{i}" for i in range(300)], k=60))
    junk = lambda: " ".join(f"{w}%%%" for w in prose().split())
    rows = [(i, junk() if i % 8 == 0 else prose()) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = judge_quality(docs, docs.filter("doc_id % 8 > 4")).collect()
    assert {row.doc_id for row in found if not row.kept} == {i for i in range(800) if i % 8 == 0}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert judge_quality(docs, docs).count() == 0
