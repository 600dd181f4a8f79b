"""Mixing documents so that domains they belong to in part reach given token shares."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcycle.llm.storage import saved

#: Hash buckets of words, a power of two.
FEATURES = 1 << 15


def hashed_words(text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of words of a text, their buckets, and how often each occurs, scaled to length one."""
    words = (text or "").encode().split()  # bytes are split at ASCII white space only
    hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
    buckets, counts = np.unique(hashes & (FEATURES - 1), return_counts=True)
    return len(words), buckets, counts / max(1.0, float(np.linalg.norm(counts)))


@F.udf(returnType=VectorUDT(), useArrow=False)
def word_vector(text: str | None) -> SparseVector:
    """Hashed words as a vector to learn from."""
    _, buckets, values = hashed_words(text)
    return SparseVector(FEATURES, buckets.tolist(), values.tolist())


def classifier(weights: np.ndarray, intercepts: np.ndarray) -> Callable[[Column | str], Column]:
    """Column function from texts to ``n_tokens`` and ``posterior``, by a linear model with one row of ``weights`` per domain."""

    @F.pandas_udf("n_tokens long, posterior array<double>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n_words, buckets, values = hashed_words(text)
            odds = weights[:, buckets] @ values + intercepts
            chances = np.exp(odds - odds.max())
            rows.append((n_words, chances / chances.sum()))
        return pd.DataFrame(rows, columns=["n_tokens", "posterior"])

    return scored


def with_posteriors(docs: DataFrame, labels: DataFrame, domains: list[str], labelled_rows: int = 20_000) -> DataFrame:
    """``docs`` with ``n_tokens`` (words) and ``posterior``: the probability of each domain, as an array.

    A multinomial logistic regression on hashed words learns from the documents named in
    ``labels`` (``doc_id``, ``domain``), at most ``labelled_rows`` of them, chosen by a hash
    of ``doc_id``.  If they show fewer than two domains there is nothing to learn, and every
    document belongs to all domains alike.
    """
    number = F.array_position(F.lit(domains), F.col("domain")) - 1
    chosen = (
        labels.select("doc_id", number.cast("double").alias("_domain"))
        .filter("_domain >= 0")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(labelled_rows)
    )
    # Written once, as training reads the labelled words several times.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    known = saved(texts.select("_domain", word_vector("text").alias("_features")), "labelled-words")
    weights, intercepts = np.zeros((len(domains), FEATURES)), np.zeros(len(domains))
    if known.select("_domain").distinct().count() > 1:
        model = LogisticRegression(
            featuresCol="_features", labelCol="_domain", family="multinomial", regParam=1e-4, maxIter=30
        ).fit(known)
        learned = model.coefficientMatrix.toArray()
        weights[: len(learned)] = learned
        # Domains after the last one with a labelled document are impossible.
        intercepts[:] = -np.inf
        intercepts[: len(learned)] = model.interceptVector.toArray()
    scored = docs.withColumn("_scored", classifier(weights, intercepts)("text"))
    return scored.select(*docs.columns, "_scored.n_tokens", "_scored.posterior")


def rate_after(steps: list[list[float]], start: float) -> Column:
    """Rate of a document after the given descent steps, each one shift per domain."""
    if not steps:
        return F.lit(start)

    def stepped(rate: Column, step: Column) -> Column:
        shifts = F.zip_with("posterior", step, lambda share, shift: share * shift)
        return F.greatest(rate - F.aggregate(shifts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0))

    return F.aggregate(F.array(*(F.array(*map(F.lit, step)) for step in steps)), F.lit(start), stepped)


def fit_rates(documents: DataFrame, targets: list[float], start: float, tolerance: float, rounds: int) -> tuple[DataFrame, list[float]]:
    """``documents`` with the ``rate`` that gives each domain its target, and the totals reached, in shares of all tokens.

    Projected gradient descent on the squared errors of the totals, over rates of zero or
    more.  Errors are weighted by how much the domains overlap among documents whose rate
    is not zero, so that a step corrects all totals at once, but for what the bound at zero
    takes away.  After a step that made things worse, all documents count for the overlap,
    which is slower but always an improvement.  It ends when every total is within
    ``tolerance`` of its target.  Each round is one distributed sum; rates are never stored,
    as every task can follow the short list of steps.
    """
    domains, wanted = range(len(targets)), np.array(targets)
    total = documents.agg(F.sum("n_tokens")).first()[0] or 1
    share = F.col("n_tokens") / total
    part = [F.col("posterior")[k] for k in domains]
    steps: list[list[float]] = []
    last, counted = np.inf, F.col("rate") > 0
    while True:
        rated = documents.withColumn("rate", rate_after(steps, start))
        sums = [share * F.col("rate") * p for p in part] + [F.when(counted, share * part[j] * part[k]) for j in domains for k in domains]
        found = np.array([value or 0.0 for value in rated.agg(*(F.sum(value) for value in sums)).first()])
        totals, overlap = found[: len(targets)], found[len(targets) :].reshape(len(targets), -1)
        errors = totals - wanted
        if len(steps) == rounds or (np.abs(errors) <= tolerance * wanted).all():
            return rated, totals.tolist()
        if np.abs(errors).sum() >= last:
            counted = F.lit(True)
        last = np.abs(errors).sum()
        steps.append((np.linalg.pinv(overlap, rcond=1e-9, hermitian=True) @ errors).tolist())


def mix_to_targets(
    docs: DataFrame, labels: DataFrame, weights: Mapping[str, float], budget: float = 1.25, tolerance: float = 0.002, rounds: int = 50
) -> DataFrame:
    """``docs`` with ``n_tokens``, ``posterior``, ``rate`` and ``copies``.

    ``weights`` names the domains and their wanted shares of the tokens; ``budget`` is the
    wanted number of tokens over those there are.  ``rate`` is how often a document should
    occur on average so that the expected tokens per domain, each document counting for
    every domain by its ``posterior``, come to the targets.  ``copies`` is the rate rounded
    up or down by a hash of ``doc_id`` and text, so that its mean is the rate.

    A warning names the domains whose targets no rates can reach, or not within ``rounds``;
    a domain without any document is one of them.

    Null and blank texts have no tokens and no influence.  Repeated rows get equal rates and
    copies.  Input columns with the names of the new ones are replaced.
    """
    docs = docs.drop("n_tokens", "posterior", "rate", "copies")
    # Written once: otherwise every use of a posterior would run the classifier again.
    scored = saved(with_posteriors(docs, labels, list(weights)), "posteriors")
    targets = [budget * weight / sum(weights.values()) for weight in weights.values()]
    rated, totals = fit_rates(scored, targets, budget, tolerance, rounds)
    missed = [f"{name} gets {got:.4f} of {wanted:.4f}" for name, got, wanted in zip(weights, totals, targets) if abs(got - wanted) > 0.01 * wanted]
    if missed:
        warnings.warn(f"Tokens for each token there is: {', '.join(missed)}", stacklevel=2)
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / (1 << 40)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance))
