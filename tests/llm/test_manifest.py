"""The manifest against one built by hand, and what a changed row does to it."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from retailcycle.llm import manifest
from retailcycle.llm.manifest import folded, merkle_manifest, record_digest, witness_digest

FIELDS = ("doc_id", "source", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row))


def tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root, and for each leaf the digests beside its path, one after the other."""
    beside, below = [""] * len(leaves), [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 3, len(leaves))) for i in range(0, len(leaves), 3)]
        for run in runs:
            for node in run:
                for i in below[node]:
                    beside[i] += "".join(leaves[other] for other in run if other != node)
        leaves = [digest(*(leaves[i] for i in run)) for run in runs]
        below = [[i for node in run for i in below[node]] for run in runs]
    return leaves[0], beside


def expected(rows: list[tuple]) -> dict[tuple, tuple[str, str, str]]:
    """Subroot, root and digest of the witness of every row."""
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((row for row in rows if row[1] == source), key=lambda row: row[0]) for source in sources]
    subtrees = [tree([leaf(row) for row in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in subtrees])
    return {
        row: (subroot, root, digest(beside[i] + upper))
        for group, (subroot, beside), upper in zip(groups, subtrees, above) for i, row in enumerate(group)
    }


@pytest.mark.parametrize("levels", [manifest.BLOCK_LEVELS, 1, 2])
def test_equals_a_manifest_built_by_hand(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rng = random.Random(4)
    sizes = {None: 4, "": 1, "a": 30, "é": 9, "z": 2, "B": 28}
    ids = iter(rng.sample(range(-50, 1000), sum(sizes.values())))
    rows = [(next(ids), source, rng.choice([None, "", "line\nline", "ü" * 9])) for source, n in sizes.items() for _ in range(n)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("root", F.lit("old"))
    found = merkle_manifest(docs.withColumn("leaf", record_digest(FIELDS)).repartition(5))
    checked = found.select(*FIELDS, "subroot", "root", witness_digest("witness").alias("proof"), folded("leaf", "witness").alias("folded")).collect()
    assert {tuple(row)[:3]: tuple(row)[3:6] for row in checked} == expected(rows)
    assert all(row.folded == row.root for row in checked)


def test_a_changed_row_no_longer_fits(spark):
    docs = spark.createDataFrame([(i, "s", f"text {i}") for i in range(10)], "doc_id long, source string, text string")
    found = merkle_manifest(docs.withColumn("leaf", record_digest(FIELDS)))
    changed = record_digest(["doc_id", "source", F.when(F.col("doc_id") == 3, "text").otherwise(F.col("text"))])
    fits = found.select("doc_id", (folded(changed, "witness") == F.col("root")).alias("fits")).collect()
    assert {row.doc_id for row in fits if not row.fits} == {3}


def test_repeated_rows_missing_ids_single_row_and_empty_table(spark):
    rows = [(1, None, "a"), (1, None, "a"), (None, None, None), (None, "s", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", record_digest(FIELDS))
    found = merkle_manifest(docs).select("root", folded("leaf", "witness").alias("folded")).collect()
    assert len(found) == 4 and len({value for row in found for value in row}) == 1
    alone = merkle_manifest(docs.filter("source = 's'")).first()
    assert alone.root == alone.subroot == alone.leaf and alone.witness == []
    assert merkle_manifest(docs.limit(0)).count() == 0
