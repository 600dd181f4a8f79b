"""Distributed numbering, tiles and previous-row lookups equal Spark's window functions."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailcycle.operators.ranking import with_ntile, with_previous, with_rank_in_group, with_row_number


def _tied_values(spark, n, partitions, distinct=7, seed=1):
    rng = np.random.default_rng(seed)
    rows = [(int(i), int(v), int(g)) for i, v, g in zip(range(n), rng.integers(0, distinct, n), rng.integers(0, 3, n))]
    return spark.createDataFrame(rows, "id long, v long, g long").repartition(partitions)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_row_number_equals_window_row_number(spark, partitions):
    df = _tied_values(spark, 2_000, partitions)
    got = with_row_number(df, [F.col("v").desc(), "id"], "rn")
    want = df.withColumn("rn", F.row_number().over(Window.orderBy(F.col("v").desc(), "id")))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())


@pytest.mark.parametrize("n,tiles", [(0, 3), (2, 5), (5, 5), (7, 3), (1_001, 5), (14, 3)])
def test_ntile_equals_builtin(spark, n, tiles):
    df = _tied_values(spark, n, 4)
    got = with_ntile(df, ["v", "id"], tiles, "tile")
    want = df.withColumn("tile", F.ntile(tiles).over(Window.orderBy("v", "id")))
    assert sorted(got.select("id", "tile").collect()) == sorted(want.select("id", "tile").collect())


def test_previous_equals_lag(spark):
    df = _tied_values(spark, 500, 5)
    got = with_previous(df, ["g"], ["v", "id"], ["v"])
    w = Window.partitionBy("g").orderBy("v", "id")
    want = df.withColumn("previous_v", F.lag("v").over(w))
    assert sorted(got.select("id", "previous_v").collect()) == sorted(want.select("id", "previous_v").collect())


def test_rank_in_group_equals_partitioned_row_number(spark):
    df = _tied_values(spark, 500, 5)
    got = with_rank_in_group(df, ["g"], ["v", "id"], "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_one_group_holding_most_rows_is_numbered_exactly(spark):
    rows = [(i, 0 if i % 3 else 1) for i in range(3_000)]
    df = spark.createDataFrame(rows, "id long, g long").repartition(8)
    got = with_rank_in_group(df, ["g"], ["id"], "r")
    hot = [r["r"] for r in got.filter("g = 0").orderBy("id").collect()]
    assert hot == list(range(1, 2_001))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-3, max_value=3), max_size=40), st.integers(min_value=1, max_value=6))
def test_ntile_property(spark, values, tiles):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = with_ntile(df, ["v", "id"], tiles, "tile")
    want = df.withColumn("tile", F.ntile(tiles).over(Window.orderBy("v", "id")))
    assert sorted(got.select("id", "tile").collect()) == sorted(want.select("id", "tile").collect())
