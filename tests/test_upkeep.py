"""Refreshed store tables against tables built from all lines, and the churn model's independence of later orders."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailcycle.operators import prediction
from retailcycle.operators.cancellations import match_cancellations
from retailcycle.operators.upkeep import TABLE_KEYS
from retailcycle.plans import jobs
from retailcycle.sources.tables import INVOICE_LINES_SCHEMA, StoreTables
from retailcycle.sources.warehouse import TableStore


def contents(database: str, spark) -> dict[str, list[str]]:
    return {name: sorted(map(str, TableStore(spark, database=database).read(name).collect())) for name in TABLE_KEYS}


def made_up_lines(rng: random.Random, number: int) -> list[tuple]:
    """Invoice lines with few different values, so that late lines change old rows."""
    start, rows = dt.datetime(2011, 10, 1), []
    for row in range(number):
        day = rng.randrange(60)
        rows.append((
            rng.choice(["1", "2", "3", "c4", None]), rng.choice(["A", "b", "B"]), rng.choice([None, "Tea", "tea", "CAFÉ", "cafe"]), rng.choice([1, 2, -1]),
            start + dt.timedelta(hours=rng.randrange(900)), rng.choice([None, *map(Decimal, ("0.004", "0.001", "0.000", "1.234", "0.002"))]),
            rng.choice([None, 1, 2, 3]), rng.choice(["France", "FRANCE", "EIRE"]), f"file{day}", row, start + dt.timedelta(days=day),
        ))
    return rows


@pytest.mark.parametrize("seed, number", [(1, 150), (2, 40), (3, 3), (4, 0)])
def test_refresh_equals_a_build_from_all_lines(spark, seed, number):
    raw = spark.createDataFrame(made_up_lines(random.Random(seed), number), INVOICE_LINES_SCHEMA)
    part, whole = f"retailcycle_test_part{seed}", f"retailcycle_test_whole{seed}"
    jobs.normalize_store_tables(raw.filter(F.col("loaded_at") < F.lit(dt.datetime(2011, 11, 1)).cast("timestamp_ntz")), TableStore(spark, database=part))
    before = contents(part, spark)
    found = {row.table_name: row for row in jobs.refresh_store_tables(raw, TableStore(spark, database=part)).collect()}
    jobs.normalize_store_tables(raw, TableStore(spark, database=whole))
    after = contents(part, spark)
    assert after == contents(whole, spark)
    for name, row in found.items():
        assert (row.rows_before, row.rows_after) == (len(before[name]), len(after[name])) and row.rows_after == row.rows_before + row.rows_added
        assert len(set(after[name]) - set(before[name])) == row.rows_added + row.rows_changed
    if number == 150:
        assert all(found[name].rows_changed for name in ("orders", "order_items"))
    again = jobs.refresh_store_tables(raw, TableStore(spark, database=part)).collect()
    assert not any(row.rows_added or row.rows_changed for row in again) and contents(part, spark) == after


def test_cancellations_match_the_latest_sale_that_is_large_enough(spark):
    rng = random.Random(5)
    day = lambda: dt.datetime(2011, 1, 1 + rng.randrange(20))
    rows = [
        (i, "C1" if cancelled else "1", rng.choice("AB"), (-1 if cancelled else 1) * rng.choice([1, 2, 3, 7, 8, 100, 2**31 - 1]), day(), rng.choice([1, 1, 1, 2]), "cancelled" if cancelled else "kept")
        for i, cancelled in enumerate(rng.random() < 0.3 for _ in range(800))
    ]
    lines = spark.createDataFrame(rows, "row_id long, invoice string, stock_code string, quantity int, invoice_date timestamp_ntz, customer_id long, step string")
    found = {row.row_id: row.sale_row_id for row in match_cancellations(lines).collect()}
    expected = {}
    for i, _, code, quantity, date, customer, step in rows:
        if step == "cancelled":
            sales = [(r[4], r[0]) for r in rows if r[6] == "kept" and r[2] == code and r[5] == customer and r[4] <= date and r[3] >= -quantity]
            expected[i] = max(sales)[1] if sales else None
    assert found == expected and None in expected.values()


def test_predictions_do_not_depend_on_later_orders(spark, data_root):
    tables = StoreTables.load(spark, f"{data_root}/sf0.01")
    store = lambda: TableStore(spark, database="retailcycle_test_prediction")
    before = {row.customer_id: row for row in jobs.predict_customer_churn(tables.orders, tables.items, store()).collect()}
    end = tables.orders.agg(F.max("order_date")).first()[0]
    as_of = F.lit(end.date() - dt.timedelta(days=91))
    fewer = tables.orders.filter((F.to_date("order_date") <= as_of) | (F.col("order_date") == F.lit(end).cast("timestamp_ntz")))
    after = {row.customer_id: row for row in jobs.predict_customer_churn(fewer, tables.items, store()).collect()}
    assert before.keys() == after.keys()
    assert all(before[key].churn_probability == after[key].churn_probability for key in before)
    assert sum(row.churned for row in after.values()) > sum(row.churned for row in before.values()) > 0


def test_prediction_without_history(spark):
    orders = spark.createDataFrame([("1", 7, dt.datetime(2011, 1, 1)), ("2", 8, dt.datetime(2011, 6, 1))], "order_id string, customer_id long, order_date timestamp_ntz")
    items = spark.createDataFrame([], "order_item_id long, order_id string, product_id string, quantity int, price decimal(10,3)")
    found = jobs.predict_customer_churn(orders, items, TableStore(spark, database="retailcycle_test_prediction")).collect()
    assert [(row.customer_id, row.churned) for row in found] == [(7, 1)] and 0 <= found[0].churn_probability <= 1
    empty = jobs.predict_customer_churn(orders.limit(0), items, TableStore(spark, database="retailcycle_test_prediction"))
    assert empty.count() == 0


def test_training_rows_are_counted_before_they_meet_in_one_task(spark):
    known = spark.range(1000).selectExpr(*(f"cast(id % 3 as int) as {name}" for name in prediction.FEATURES), "cast(id % 2 as int) as churned")
    rows = prediction.training_rows(known)
    assert rows.rdd.getNumPartitions() == 1 and "Coalesce" not in rows._jdf.queryExecution().toString()
    assert sum(row.weight for row in rows.collect()) == 1001
