"""Eleven staged lines that sit on the boundaries of the cleaning, banding and churn rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from retailcycle.operators import churn, cohorts, normalize, quality, sales

STAGED_SCHEMA = (
    "row_id bigint, invoice string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, price decimal(10,3), customer_id bigint, country string"
)


def _t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


ROWS = [
    (1, "1001", "A1", "MUG", 2, _t("2010-01-15 10:00"), Decimal("25.000"), 1, "France"),
    (2, "1001", "A1", "BLUE MUG", 2, _t("2010-01-15 10:01"), Decimal("25.000"), 1, "France"),
    (3, "1002", "B2", "LAMP", 6, _t("2010-02-15 09:00"), Decimal("25.000"), 1, "Belgium"),
    (4, "1003", "A1", "MUG", 16, _t("2010-12-09 00:01"), Decimal("10.000"), 1, "France"),
    (5, "1004", "A1", "MUG", 5, _t("2010-09-10 00:00"), Decimal("1.000"), 2, "Spain"),
    (6, "1005", "B2", "LAMP", 20, _t("2010-09-09 23:59"), Decimal("25.000"), 3, "Spain"),
    (7, "C1006", "B2", "LAMP", -1, _t("2010-12-20 12:00"), Decimal("25.000"), 3, "Spain"),
    (8, "1007", "A1", "MUG", 1, _t("2010-06-01 12:00"), Decimal("0.000"), 4, "Italy"),
    (9, "1008", "A1", "MUG", 1, _t("2010-06-01 12:00"), Decimal("5.000"), None, "Italy"),
    (10, "1004", "P3", "PAD", 1, _t("2010-09-10 00:05"), Decimal("0.001"), 2, "Spain"),
    (11, "1004", "P4", "PIN", 1, _t("2010-09-10 00:05"), Decimal("1.234"), 2, "Spain"),
]


@pytest.fixture(scope="module")
def store(spark):
    staged = spark.createDataFrame(ROWS, STAGED_SCHEMA)
    labelled = quality.label_cleaning_steps(staged)
    clean = quality.clean_lines(labelled)
    return {
        "labelled": labelled,
        "customers": normalize.build_customers(clean),
        "products": normalize.build_products(clean),
        "orders": normalize.build_orders(clean),
        "items": normalize.build_order_items(clean),
    }


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_cleaning_audit(store):
    audit = _as_dict(quality.cleaning_audit(store["labelled"]), "step", "row_count")
    assert audit == {"guest": 1, "duplicate": 1, "cancelled": 1, "bad_price": 1, "kept": 7}


def test_resolved_country_and_name(store):
    assert _as_dict(store["customers"], "customer_id", "country")[1] == "Belgium"
    assert _as_dict(store["products"], "product_id", "product_name")["A1"] == "MUG"


def test_table_sizes_and_revenue(store):
    counts = sales.table_counts(store["customers"], store["orders"], store["products"], store["items"]).collect()[0]
    assert tuple(counts) == (3, 5, 4, 7)
    assert float(sales.total_revenue(store["items"]).collect()[0][0]) == pytest.approx(866.23)


def test_item_prices_are_rounded_then_restored(store):
    prices = _as_dict(store["items"], "product_id", "price")
    assert prices["P3"] == Decimal("0.001")
    assert prices["P4"] == Decimal("1.230")


def test_order_value_and_basket_bands(store):
    segments = sales.order_value_segments(store["items"]).collect()
    assert sorted(tuple(r)[-1] for r in segments) == [1, 2, 2]
    baskets = sales.basket_size_distribution(store["items"]).collect()[0]
    assert tuple(baskets) == (1, 2, 2)


def test_churn_rate(store):
    row = churn.churn_rate(store["customers"], store["orders"]).collect()[0]
    assert (row["total_customers"], row["churn_customers"]) == (3, 1)
    assert tuple(row)[2:] == pytest.approx((33.33333, 66.66667))


def test_idle_boundary(store):
    status = _as_dict(churn.customer_churn_status(store["orders"]), "customer_id", "churn_status")
    assert status[2] == churn.ACTIVE
    assert status[3] == churn.CHURNED


def test_purchase_gaps_and_cadence(store):
    gaps = sorted(r[-1] for r in churn.purchase_intervals(store["orders"]).collect())
    assert gaps == [31, 297]
    segments = {tuple(r)[0]: tuple(r)[-1] for r in churn.cadence_segments(store["orders"]).collect()}
    assert segments.get("Rare Buyers") == 1
    assert sum(segments.values()) == 1


def test_churned_revenue_band(store):
    rows = churn.churned_customer_revenue(store["orders"], store["items"]).collect()
    assert len(rows) == 1
    assert "Medium Revenue" in tuple(rows[0])


def test_cohort_retention(store):
    retention = cohorts.cohort_retention(cohorts.cohort_activity(store["orders"]))
    cells = sorted((str(r[0]), r[1], r[2], float(r[-1])) for r in retention.collect())
    assert [c[:3] for c in cells] == [("2010-01", 0, 1), ("2010-01", 10, 1), ("2010-09", 0, 2)]
    assert all(c[3] == pytest.approx(100.0) for c in cells)


def test_cancellations_by_product(spark):
    staged = spark.createDataFrame(ROWS, STAGED_SCHEMA)
    got = [r.asDict() for r in quality.cancellations_by_product(staged).collect()]
    assert got == [
        {"stock_code": "B2", "line_count": 3, "cancelled_lines": 1, "cancelled_units": 1, "cancelled_share": 33.33}
    ]


def test_churn_by_country_counts_every_listing_and_unlisted_buyers(spark, store):
    # Customer 1 is listed twice under one country, customer 2 under two
    # countries, and customer 3 (churned: 91 idle days) is not listed at all.
    listed = spark.createDataFrame(
        [(1, "France"), (1, "France"), (2, "Spain"), (2, "Portugal")], "customer_id bigint, country string"
    )
    rows = churn.churn_by_country(listed, store["orders"]).collect()
    got = {r["country"]: (r["total_customers"], r["churn_customers"], r["churn_rate"]) for r in rows}
    assert got == {"France": (1, 0, 0.0), "Spain": (1, 0, 0.0), "Portugal": (1, 0, 0.0), None: (1, 1, 100.0)}


def test_cleaning_rules_one_by_one_equal_the_labelled_pass(spark, data_root):
    from retailcycle.plans import runs

    for folder in ("sf0.001", "odd"):
        staged = runs.stage_invoice_lines(spark, f"{data_root}/{folder}")
        chained = (
            staged.transform(quality.drop_guest_rows)
            .transform(quality.drop_duplicate_rows)
            .transform(quality.drop_cancellations)
            .transform(quality.drop_nonpositive_prices)
        )
        labelled = quality.clean_lines(quality.label_cleaning_steps(staged))
        assert sorted(r["row_id"] for r in chained.select("row_id").collect()) == sorted(
            r["row_id"] for r in labelled.select("row_id").collect()
        )


def test_repair_prices_restores_only_zero_prices(spark):
    clean = spark.createDataFrame(
        [
            (1, "1004", "P3", Decimal("0.001")),
            (2, "1004", "P3", Decimal("0.004")),
            (3, "1004", "P4", Decimal("1.234")),
            (4, "1005", "P5", Decimal("0.002")),
        ],
        "row_id bigint, invoice string, stock_code string, price decimal(10,3)",
    )
    items = spark.createDataFrame(
        [(1, "1004", "P3", 1, Decimal("0.000")), (3, "1004", "P4", 1, Decimal("1.230")), (4, "1005", "P5", 1, None)],
        "order_item_id bigint, order_id string, product_id string, quantity int, price decimal(10,3)",
    )
    got = {r["order_item_id"]: r["price"] for r in normalize.repair_prices(items, clean).collect()}
    assert got == {1: Decimal("0.001"), 3: Decimal("1.230"), 4: None}


def test_monthly_new_customers(store):
    rows = cohorts.monthly_new_customers(store["orders"]).collect()
    got = {r["order_month"]: (r["active_customers"], r["new_customers"], r["returning_customers"]) for r in rows}
    assert got == {"2010-01": (1, 1, 0), "2010-02": (1, 0, 1), "2010-09": (2, 2, 0), "2010-12": (1, 0, 1)}
