"""Campaign lists against their sources, kept tables against their keys, and forecasts that see no later orders."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from retailcycle.operators import churn, rfm
from retailcycle.operators.demand import forecast_product_demand
from retailcycle.plans import jobs
from retailcycle.sources.tables import StoreTables
from retailcycle.sources.warehouse import TableStore


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, spark, data_root) -> StoreTables:
    return StoreTables.load(spark, f"{data_root}/{request.param}")


def test_each_campaign_holds_the_customers_of_its_source(spark, tables):
    o, i = tables.orders, tables.items
    found = jobs.retention_campaigns(tables, TableStore(spark, database="retailcycle_test_campaigns")).collect()
    segments = rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(o, i), recent_is_best=True))
    sources = {
        "second_purchase": churn.second_purchase_targets(o),
        "early_warning": churn.early_warning_customers(o),
        "vip": churn.customer_value_tiers(o, i).filter("customer_value_segment = 'High Value'"),
        "win_back": segments.filter("rfm_segment = 'At Risk'"),
        "onboarding": churn.first_purchase_risk(tables.products, o, i),
    }
    for name, source in sources.items():
        customers = sorted(row.customer_id for row in source.collect())
        assert sorted(row.customer_id for row in found if row.campaign == name) == customers
    assert len({(row.customer_id, row.campaign) for row in found}) == len(found)
    # Scored with the most recent customers first, customers at risk have been idle longer than most.
    idle = {row.at_risk: row.idle for row in segments.groupBy((F.col("rfm_segment") == "At Risk").alias("at_risk")).agg(F.avg("recency").alias("idle")).collect()}
    assert idle[True] > idle[False]


def test_kept_tables_break_no_key_and_stay_as_they_are(spark, tables):
    store = TableStore(spark, database="retailcycle_test_constraints")
    removed = jobs.enforce_constraints(tables, store).collect()
    kept = StoreTables(*(store.read(f"{name}_kept") for name in ("customers", "products", "orders", "order_items")))
    assert {row.violations for row in store.read("kept_constraint_report").collect()} == {0}
    given = sum(df.count() for df in (tables.customers, tables.products, tables.orders, tables.items))
    assert given == sum(df.count() for df in (kept.customers, kept.products, kept.orders, kept.items)) + sum(row.row_count for row in removed)
    listed = [row.customer_id for row in tables.customers.collect()]
    sound = tables.orders.filter(F.col("customer_id").isNull() | F.col("customer_id").isin(listed))
    earliest = {row.order_id: row.order_date for row in sound.groupBy("order_id").agg(F.min("order_date").alias("order_date")).collect()}
    assert {row.order_id: row.order_date for row in kept.orders.collect()} == earliest
    assert jobs.enforce_constraints(kept, TableStore(spark, database="retailcycle_test_constraints_again")).count() == 0


def test_forecasts_beat_the_usual_level_and_see_no_later_orders(spark, data_root):
    tables = StoreTables.load(spark, f"{data_root}/sf0.1")
    before = {(row.product_id, row.order_month): row for row in forecast_product_demand(tables.orders, tables.items).collect()}
    end = tables.orders.agg(F.max("order_date")).first()[0]
    first = dt.datetime(end.year, end.month - 3, 1)
    fewer = tables.orders.filter((F.col("order_date") < F.lit(first).cast("timestamp_ntz")) | (F.col("order_date") == F.lit(end).cast("timestamp_ntz")))
    after = {(row.product_id, row.order_month): row for row in forecast_product_demand(fewer, tables.items).collect()}
    assert {key: row.forecast_units for key, row in before.items()} == {key: row.forecast_units for key, row in after.items()}
    assert sum(row.actual_units for row in after.values()) < sum(row.actual_units for row in before.values())

    dated = tables.items.join(tables.orders, "order_id").filter(F.col("order_date") < F.lit(first).cast("timestamp_ntz"))
    monthly = dated.groupBy("product_id", F.trunc("order_date", "month")).agg(F.log1p(F.greatest(F.sum("quantity"), F.lit(0))).alias("level"))
    start = tables.orders.agg(F.min("order_date")).first()[0]
    months = (first.year - start.year) * 12 + first.month - start.month
    usual = {row.product_id: row.total / months for row in monthly.groupBy("product_id").agg(F.sum("level").alias("total")).collect()}
    error = lambda level: sum((level(row) - math.log1p(max(row.actual_units, 0))) ** 2 for row in before.values())
    assert error(lambda row: math.log1p(row.forecast_units)) < error(lambda row: usual[row.product_id])


def test_forecast_of_an_empty_table(spark, data_root):
    tables = StoreTables.load(spark, f"{data_root}/sf0.001")
    assert forecast_product_demand(tables.orders.limit(0), tables.items).count() == 0
