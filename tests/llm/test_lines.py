"""Removed lines against a comparison of all pairs of lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from retailcycle.llm import lines as lines_module
from retailcycle.llm.lines import drop_repeated_lines
from retailcycle.llm.text import may_be_among


def expected_texts(docs: dict[int, str | None]) -> dict[int, str | None]:
    places = [(key, i, set(line.split())) for key in sorted(docs) if docs[key] for i, line in enumerate(docs[key].split("\n")) if line.split()]
    gone = {
        (key, i)
        for at, (key, i, words) in enumerate(places)
        if any(5 * len(words & other) >= 4 * len(words | other) for _, _, other in places[:at])
    }
    return {
        key: text if text is None else "\n".join(line for i, line in enumerate(text.split("\n")) if (key, i) not in gone)
        for key, text in docs.items()
    }


@pytest.mark.parametrize("crowd", [lines_module.CROWD, 2])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(lines_module, "CROWD", crowd)
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    made = [rng.sample(words, rng.randint(1, 40)) for _ in range(120)]
    docs: dict[int, str | None] = {0: None, 1: "", 2: "\n\n", 3: "a b c d", 4: "a b c d", 5: "a a a a a\n a\ta a a a "}
    while len(docs) < 160:
        lines = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(made))
            for _ in range(rng.choice((0, 0, 1, 2, 5))):
                line[rng.randrange(len(line))] = rng.choice(words)
            lines.append(" ".join(line))
        docs[len(docs)] = "\n".join(lines)
    frame = spark.createDataFrame([(k, t, "kept", k) for k, t in docs.items()], "doc_id long, text string, line string, n_removed_lines long")
    found = drop_repeated_lines(frame.repartition(4)).collect()
    assert {row.doc_id: row.text for row in found} == expected_texts(docs)
    assert {row.line for row in found} == {"kept"} and len(found) == len(docs)
    assert sum(row.n_removed_lines for row in found) > 50


def test_long_lines_at_the_edge_of_the_similarity(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(900)]
    docs: dict[int, str | None] = {}
    for size in (60, 64, 65, 120, 128, 130, 256, 270, 700):
        line = rng.sample(words, size)
        new = [f"{size}-{i}" for i in range(size)]
        # Words are replaced or left out around the number at which lines stop being similar.
        for n in (0, size // 9 - 1, size // 9, size // 9 + 1, size // 9 + 2):
            docs[len(docs)] = " ".join(new[:n] + line[n:])
        for n in (size // 5 - 1, size // 5, size // 5 + 1):
            docs[len(docs)] = " ".join(line[n:])
    found = drop_repeated_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert {row.doc_id: row.text for row in found} == expected_texts(docs)


def test_short_lines_go_too(spark):
    docs = spark.createDataFrame([(1, "Menu\n\nread more"), (2, "Menu\n\nmore  read\nnew"), (3, "a b c d\n"), (4, "a b c d e\n")], "doc_id long, text string")
    found = {row.doc_id: row.text for row in drop_repeated_lines(docs).collect()}
    assert found == {1: "Menu\n\nread more", 2: "\nnew", 3: "a b c d\n", 4: ""}


def test_repeated_rows_missing_ids_and_empty_table(spark):
    line = "one line of six plain words"
    docs = spark.createDataFrame([(2, line), (2, line), (None, line), (3, f"{line}\nrest")], "doc_id long, text string")
    found = sorted((row.doc_id or 0, row.text) for row in drop_repeated_lines(docs).collect())
    assert found == [(0, line), (2, ""), (2, ""), (3, "rest")]
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_rows_without_a_partner_are_left_out_before_a_join(spark, tmp_path):
    rows = spark.range(20000).select(F.xxhash64("id").alias("key"), "id")
    for step in (7, 500, 30000):
        rows.filter(F.col("id") % step == 1).select("key").write.parquet(f"{tmp_path}/{step}")
        keys = spark.read.parquet(f"{tmp_path}/{step}")
        found = {row.id for row in rows.filter(may_be_among("key", keys)).collect()}
        wanted = set(range(1, 20000, step))
        assert wanted <= found and len(found) < len(wanted) + 2000
        assert rows.filter(~may_be_among("key", keys)).count() == 20000 - len(found)
    assert rows.filter(may_be_among("key", keys.limit(0))).count() == 0
