"""Removed passages against a comparison of all windows."""

from __future__ import annotations

import random
import re

import pytest

from retailcycle.llm import passages
from retailcycle.llm.passages import drop_repeated_passages


def expected_words(docs: list[tuple], window: int) -> dict[int, list[str]]:
    seen, kept = set(), {}
    for key, text in sorted(docs, key=lambda row: row[0]):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        gone = set()
        for start in range(len(words) - window + 1):
            run = tuple(words[start : start + window])
            if run in seen:
                gone.update(range(start, start + window))
            seen.add(run)
        kept[key] = [w for i, w in enumerate(words) if i not in gone]
    return kept


@pytest.mark.parametrize("window, batch", [(20, 10_000), (5, 7), (12, 1)])
def test_equals_a_comparison_of_all_windows(spark, window, batch):
    rng = random.Random(window)
    made = [[f"w{rng.randrange(400)}" for _ in range(rng.randint(10, 70))] for _ in range(25)]
    docs: list[tuple] = [(0, None), (1, ""), (2, " \n "), (3, "a " * 90), (4, "A " * 30 + "a " * 30)]
    while len(docs) < 150:
        parts = [rng.choice(made)[rng.randrange(8) :] if rng.random() < 0.6 else [f"w{rng.randrange(400)}" for _ in range(20)] for _ in range(rng.randint(0, 6))]
        docs.append((len(docs) * 3, rng.choice([" ", "\n", " \t"]).join(word for part in parts for word in part)))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        frame = spark.createDataFrame([(k, t, "old") for k, t in rng.sample(docs, len(docs))], "doc_id long, text string, factors string")
        found = drop_repeated_passages(frame.repartition(4), window).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {row.doc_id: (row.text or "").split() for row in found} == expected_words(docs, window)
    texts = dict(docs)
    assert sum(row.n_removed for row in found) > 500
    for row in found:
        words = (texts[row.doc_id] or "").split()
        assert row.n_words == len(words) and row.n_removed == sum(factor.length for factor in row.factors)
        for factor in row.factors:
            source = texts[factor.from_document].split()[factor.from_start :][: factor.length]
            assert words[factor.start :][: factor.length] == source


def test_white_space_stays_between_kept_words(spark):
    passage = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(1, passage), (2, f"new\n\n{passage}\nend  of text"), (3, None)], "doc_id int, text string")
    assert {row.doc_id: row.text for row in drop_repeated_passages(docs).collect()} == {1: passage, 2: "new\n\nend  of text", 3: None}


def test_repeated_rows_missing_ids_very_long_text_and_empty_table(spark, monkeypatch):
    passage = " ".join(map(str, range(25)))
    docs = spark.createDataFrame([(2, passage), (2, passage), (None, "x"), (5, f"{passage} {passage}"), (9, "y " * 700_000)], "doc_id long, text string")
    found = sorted(((row.doc_id or 0, row.n_words, row.n_removed) for row in drop_repeated_passages(docs).collect()))
    assert found == [(0, 1, 0), (2, 25, 0), (2, 25, 0), (5, 50, 50), (9, 700_000, 699_999)]
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_smallest_in_reach():
    import numpy as np

    values = np.array([5, 3, 8, 1, 9, 9, 9, 2])
    for reach in range(1, 8):
        assert passages.smallest_in_reach(values, reach).tolist() == [min(values[i : i + reach]) for i in range(len(values) - reach + 1)]
