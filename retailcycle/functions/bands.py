"""First-match banding of a value, as a chain of ``CASE WHEN`` branches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match_band(rules: Sequence[tuple[Column, str]], otherwise: str) -> Column:
    """Label from the first rule whose condition holds, else ``otherwise``.

    A null value makes every comparison null, so it falls through to
    ``otherwise``; the reports rely on that for missing revenue.
    """
    expr = None
    for condition, label in rules:
        expr = F.when(condition, label) if expr is None else expr.when(condition, label)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)
