"""Global aggregates attached to every row without a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def scalar_columns(one_row: DataFrame) -> list[Column]:
    """Each column of a one-row aggregate as an uncorrelated scalar subquery.

    Spark evaluates such a subquery once, merges subqueries over the same
    aggregate into one, and passes the value to every task as a constant, so
    attaching a dataset-wide end date or total plans no join or exchange.
    An empty ``one_row`` gives nulls.
    """
    return [one_row.select(c).scalar().alias(c) for c in one_row.columns]


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of the one-row aggregate ``one_row`` added to every row."""
    return df.select("*", *scalar_columns(one_row))
