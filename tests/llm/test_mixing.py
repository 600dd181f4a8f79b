"""Mixing: held-out accuracy of the posteriors and domain totals against the targets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from retailcycle.llm.mixing import fit_rates, mix_to_targets

WEIGHTS = {"plain": 0.6, "sport": 0.3, "law": 0.1}


@pytest.fixture(scope="module")
def mixed(spark):
    """Made-up documents of three domains, one in three of them labelled."""
    rng = random.Random(6)
    names = ["plain", "plain", "plain", "sport", "law", "law"]
    rows = []
    for key in range(1500):
        domain = names[key % 6]
        own = [f"{domain}{rng.randrange(40)}" for _ in range(rng.randint(5, 60))]
        rows.append((key, " ".join(own + [f"any{rng.randrange(200)}" for _ in own]), domain, -1.0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, rate double")
    labels = docs.filter("pmod(doc_id div 6, 3) = 0").select("doc_id", "domain")
    return docs, labels, mix_to_targets(docs, labels, WEIGHTS).cache()


def test_posteriors_on_unlabelled_documents(mixed):
    docs, labels, found = mixed
    best = F.element_at(F.array(*map(F.lit, WEIGHTS)), F.array_position("posterior", F.array_max("posterior")).cast("int"))
    right = found.join(labels.select("doc_id"), "doc_id", "left_anti").agg(F.avg((best == F.col("domain")).cast("int"))).first()[0]
    assert right > 0.97


def test_expected_totals_meet_the_targets(mixed):
    _, _, found = mixed
    tokens = found.agg(F.sum("n_tokens")).first()[0]
    for k, weight in enumerate(WEIGHTS.values()):
        expected, drawn = found.agg(
            F.sum(F.col("rate") * F.col("n_tokens") * F.col("posterior")[k]), F.sum(F.col("copies") * F.col("n_tokens") * F.col("posterior")[k])
        ).first()
        assert expected == pytest.approx(1.25 * weight * tokens, rel=0.003)
        assert drawn == pytest.approx(expected, rel=0.12)
    assert found.filter("rate < 0 or copies < 0").count() == 0


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (3, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, domain string")
    rows = mix_to_targets(docs, labels, WEIGHTS, rounds=2).collect()
    assert sorted(row.n_tokens for row in rows) == [0, 0, 0, 2]
    assert mix_to_targets(docs.limit(0), labels, WEIGHTS).count() == 0


def rates_of(spark, posteriors: list[tuple[float, ...]], targets: list[float]):
    documents = spark.createDataFrame([(10, list(p)) for p in posteriors], "n_tokens long, posterior array<double>")
    return fit_rates(documents, targets, sum(targets), 0.001, 30)


@pytest.mark.parametrize("targets", [[1.19, 0.0375, 0.025], [0.2, 0.1, 0.9], [0.05, 0.9, 0.05]])
def test_targets_far_from_the_given_shares(spark, targets):
    rng = random.Random(1)
    posteriors = [(1 - b - c, b, c) for b, c in ((rng.random() ** 4 * 0.5, rng.random() ** 4 * 0.5) for _ in range(200))]
    posteriors += [(0.02, 0.97, 0.01)] * 20 + [(0.01, 0.01, 0.98)] * 20
    rated, totals = rates_of(spark, posteriors, targets)
    assert totals == pytest.approx(targets, rel=0.001)
    assert rated.filter("rate < 0").count() == 0


def test_a_target_out_of_reach_is_reported(spark):
    docs = spark.createDataFrame([(i, "a b c" if i % 2 else "x y z") for i in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "if(doc_id % 2 = 1, 'one', 'two') domain")
    with pytest.warns(UserWarning, match="none gets 0.0000 of"):
        mix_to_targets(docs, labels, {"one": 0.5, "two": 0.3, "none": 0.2}, rounds=5)
