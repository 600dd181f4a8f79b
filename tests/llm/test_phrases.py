"""Phrases and their scores against counts of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from retailcycle.llm.phrases import mine_phrases


def expected(docs: list[tuple], least: int, most: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, most + 1):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        found = {phrase for phrase, count in f.items() if len(phrase) > 1 and count >= least}
        held = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        kept = [p for p in found if not any(len(q) > len(p) and f[q] >= f[p] and held(p, q) for q in found)]
        scored = []
        for phrase in kept:
            a = f[phrase]
            score, _, left, right = min((1000 * a * n // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(rows)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(6)
    words = ["the", "of", "Über", "ü", "new", "York", "city", "x", "\x00"] + [f"w{i}" for i in range(30)]
    rows: list[tuple] = [("en", None), ("en", ""), (None, ".,\n ;"), ("en", "x " * 500)]
    for _ in range(300):
        parts = [rng.choice(["new york city", "the state of the art", rng.choice(words), rng.choice(words)]) for _ in range(rng.randint(0, 30))]
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(part + rng.choice([" ", " ", "\t ", ", ", "\n", ".\r"]) for part in parts)))
    return rows


@pytest.mark.parametrize("least, most, top, budget", [(20, 5, 50, 1 << 19), (5, 5, 2000, 300), (10, 3, 2000, 40)])
def test_equals_counts_of_all_runs(spark, docs, least, most, top, budget):
    frame = spark.createDataFrame([(lang, text, 1) for lang, text in docs], "lang string, text string, n int").repartition(3)
    found = mine_phrases(frame, least=least, most_words=most, top=top, budget=budget).collect()
    want = expected(docs, least, most, top)
    assert sorted(tuple(row) for row in found) == want and len(want) > 20


def test_empty_table(spark, docs):
    assert mine_phrases(spark.createDataFrame(docs, "lang string, text string").limit(0)).count() == 0
