"""Calendar arithmetic, rounding and histogram edges on small built inputs."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailcycle.functions import calendar_days
from retailcycle.functions.dates import elapsed_months
from retailcycle.functions.rounding import half_up_ratio
from retailcycle.functions.text import starts_with_cancel_prefix
from retailcycle.operators.reports import histogram


@pytest.mark.parametrize(
    "start,end,months",
    [
        ("2010-01-31 00:00", "2010-02-28 00:00", 0),
        ("2010-01-15 10:00", "2010-02-15 09:00", 0),
        ("2010-01-15 10:00", "2010-02-15 10:00", 1),
        ("2010-01-15 10:00", "2010-12-09 00:01", 10),
        ("2010-12-31 23:59", "2011-01-01 00:00", 0),
        ("2010-03-01 00:00", "2010-03-01 00:00", 0),
    ],
)
def test_elapsed_months(spark, start, end, months):
    df = spark.createDataFrame(
        [(dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(elapsed_months("a", "b")).collect()[0][0] == months


def test_calendar_days_ignores_time_of_day(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2010, 9, 9, 23, 59), dt.datetime(2010, 12, 9, 0, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(calendar_days("a", "b")).collect()[0][0] == 91


@pytest.mark.parametrize("a,b", [(1, 3), (2, 3), (1, 8), (5, 16), (7, 7), (0, 9), (1368, 4147), (79, 145)])
def test_half_up_ratio_matches_decimal(spark, a, b):
    df = spark.createDataFrame([(a, b)], "a long, b long")
    got = df.select(half_up_ratio(F.col("a"), F.col("b"))).collect()[0][0]
    want = (Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
    assert float(got) == float(want)


def test_cancel_prefix_is_case_insensitive(spark):
    df = spark.createDataFrame([("C1",), ("c2",), ("3",), (None,), ("XC4",)], "invoice string")
    flags = [r[0] for r in df.select(starts_with_cancel_prefix("invoice")).collect()]
    assert [bool(f) for f in flags] == [True, True, False, False, False]


@pytest.mark.parametrize(
    "values",
    [
        [1.0, 2.0, 2.5, 7.0, 10.0, 1000.0],
        [5.0, 5.0, 5.0],
        list(np.random.default_rng(3).uniform(0, 1000, 500)),
        [0.0, 1000.0],
    ],
)
def test_histogram_equals_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = histogram(df, "x", 30).collect()
    counts, edges = np.histogram(values, bins=30)
    assert [r["row_count"] for r in got] == list(counts)
    assert [r["lower_edge"] for r in got] == pytest.approx(list(edges[:-1]))
    assert [r["upper_edge"] for r in got] == pytest.approx(list(edges[1:]))


def test_histogram_of_nothing_is_empty(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert histogram(df, "x", 30).count() == 0
