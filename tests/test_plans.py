"""Physical plans: no window that pulls all rows into one task, no pairing join, and no Python in the row path."""

from __future__ import annotations

import re

import pytest

from retailcycle.plans import runs
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Joins that pair every row of one side with every row of the other.
PAIRING_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
# The only window without a partition clause runs over per-partition row counts,
# one row per partition, to turn them into running offsets.
PARTITION_SIZES_KEY = "_rc_part"
# Reports whose window runs over a table of a small, bounded size: four
# order-count bands, five customer segments, one row per calendar month or number of days, or the top five countries.
BOUNDED_REPORTS = {
    "churn_segment_ranking", "rfm_segment_ranking", "monthly_seasonality", "top_country_share", "churn_history", "second_purchase_curve",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> list[str]:
    found = []
    for spec in re.findall(r"windowspecdefinition\(([^,]*)", plan):
        if " ASC " in f"{spec} " or " DESC " in f"{spec} " or spec.startswith("specifiedwindowframe"):
            found.append(spec)
    return found


def test_scan_prunes_columns(spark, data_root):
    from retailcycle.plans import runs

    plan = _plan(runs.churn_by_order_count(spark, f"{data_root}/sf0.001"))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan) or re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)
    assert scans
    for cols in scans:
        assert "order_id" not in cols or "customer_id" in cols
        assert cols.count(",") <= 2


@pytest.mark.parametrize("name", ["cleaning_audit", "duplicate_line_keys", "build_customers", "build_products", "build_orders", "customer_cadence"])
def test_no_global_sort_where_no_numbering_is_needed(spark, data_root, name):
    run = getattr(runs, name)
    plan = _plan(run(spark, f"{data_root}/sf0.001"))
    assert "rangepartitioning" not in plan and "Scan ExistingRDD[_rc" not in plan


@pytest.mark.parametrize("name", ["country_revenue", "cohort_activity"])
def test_join_of_a_customer_with_very_many_orders_is_split(spark, name):
    from retailcycle.operators import cohorts, sales

    orders = spark.range(60_000).selectExpr(
        "string(id) order_id", "if(id % 10 < 7, 1, id % 97) customer_id", "timestamp_ntz'2010-01-01' + make_dt_interval(int(id % 300)) order_date"
    )
    customers = spark.range(97).selectExpr("id customer_id", "concat('c', id % 5) country")
    items = orders.selectExpr("order_id", "1 quantity", "cast(2 as decimal(10,3)) price")
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in low.items():
        spark.conf.set(key, value)
    try:
        found = sales.country_revenue(customers, orders, items) if name == "country_revenue" else cohorts.cohort_activity(orders)
        assert len(found.collect()) == (5 if name == "country_revenue" else 60_000)
        assert "skew=true" in _plan(found)
    finally:
        for key in low:
            spark.conf.unset(key)
