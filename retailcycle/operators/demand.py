"""Forecasts of how many units of each product will be sold in the next months."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months that a forecast covers.
AHEAD = 3
#: Months that count as recent, and those after which a season comes back.
RECENT, YEAR = 3, 12
#: How many rows the assumption that nothing changes weighs as much as.
CAUTION = 50.0


def _month(date: Column | str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def monthly_units(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``product_id``, ``month`` (counted from year 0) and the ``units`` ordered in it."""
    dated = orders.select("order_id", _month("order_date").alias("month"))
    return items.join(dated, "order_id").groupBy("product_id", "month").agg(F.sum("quantity").alias("units"))


def product_history(units: DataFrame, first: int, until: int) -> DataFrame:
    """Per product with a sale before the month ``until``, the logarithm of its units in every month from ``first`` on."""
    by_month = units.filter(F.col("month") < until).groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("_units"))
    level = lambda month: F.round(F.log1p(F.greatest(F.coalesce(F.try_element_at("_units", month), F.lit(0)), F.lit(0))), 6)
    return by_month.select("product_id", F.transform(F.sequence(F.lit(first), F.lit(until - 1)), level).alias("levels"))


def with_signals(history: DataFrame, months: Column) -> DataFrame:
    """A row for each product and each of ``months`` (start and month ahead): what was known at the start.

    ``usual`` is the mean level of all months before it; ``recent`` and ``season`` say how far the last months and the same
    month a year earlier were off it.
    """
    rows = history.select("*", F.explode(months).alias("_m")).select("*", "_m.start", "_m.ahead")
    mean = lambda levels: F.aggregate(levels, F.lit(0.0), lambda a, b: a + b) / F.greatest(F.size(levels), F.lit(1))
    usual = rows.withColumn("usual", F.round(mean(F.slice("levels", F.lit(1), F.col("start"))), 6))
    from_recent = F.greatest(F.col("start") - RECENT, F.lit(0))
    recent = mean(F.slice("levels", from_recent + 1, F.col("start") - from_recent))
    a_year_before = F.get("levels", F.when(F.col("start") + F.col("ahead") >= YEAR, F.col("start") + F.col("ahead") - YEAR))
    return usual.withColumns({
        "recent": F.round(recent - F.col("usual"), 6),
        "season": F.coalesce(F.round(a_year_before - F.col("usual"), 6), F.lit(0.0)),
    })


def fit_weights(history: DataFrame, months: int) -> list[float]:
    """Weights of a constant, ``recent`` and ``season`` that would have forecast the known months best.

    Least squares over every product and every start with enough months before it, from
    exact sums, so the weights are the same on every run.
    """
    starts = [(start, ahead) for start in range(RECENT, months) for ahead in range(AHEAD) if start + ahead < months]
    if not starts:
        return [0.0, 0.0, 0.0]
    every = F.array(*(F.struct(F.lit(start).alias("start"), F.lit(ahead).alias("ahead")) for start, ahead in starts))
    known = with_signals(history, every).withColumn("off", F.get("levels", F.col("start") + F.col("ahead")) - F.col("usual"))
    signals = [F.lit(1.0), F.col("recent"), F.col("season")]
    total = lambda a, b: F.coalesce(F.sum((a * b).cast("decimal(28,10)")), F.lit(0))
    pairs = [total(a, b) for a in signals for b in (*signals, F.col("off"))]
    sums = np.array([float(value) for value in known.agg(*(pair.alias(f"s{i}") for i, pair in enumerate(pairs))).first()]).reshape(3, 4)
    return np.linalg.solve(sums[:, :3] + CAUTION * np.eye(3), sums[:, 3]).tolist()


def forecast_product_demand(orders: DataFrame, items: DataFrame, first_month: dt.date | None = None) -> DataFrame:
    """``forecast_units`` and ``actual_units`` of every product sold before, for three months from ``first_month`` on.

    ``first_month`` is by default three months before that of the latest order.  The
    forecast starts from a product's usual level and moves it by the season and by recent
    months as far as that would have helped before; later orders have no part in it.
    """
    span = orders.agg(F.min(_month("order_date")), F.max(_month("order_date"))).first()
    first, last = (0, AHEAD) if span[0] is None else span
    until = last - AHEAD if first_month is None else first_month.year * 12 + first_month.month - 1
    units = monthly_units(orders, items)
    history = product_history(units, min(first, until - 1), until)
    months = max(1, until - first)
    base, recent, season = fit_weights(history, months)
    ahead = F.array(*(F.struct(F.lit(months).alias("start"), F.lit(k).alias("ahead")) for k in range(AHEAD)))
    level = F.col("usual") + base + recent * F.col("recent") + season * F.col("season")
    forecast = with_signals(history, ahead).select(
        "product_id", (F.col("ahead") + until).alias("month"), F.expm1(F.greatest(level, F.lit(0.0))).alias("forecast_units")
    )
    order_month = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return forecast.join(units, ["product_id", "month"], "left").select(
        "product_id", order_month.alias("order_month"), "forecast_units", F.coalesce("units", F.lit(0)).alias("actual_units")
    )
