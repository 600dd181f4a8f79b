"""Queries without reference SQL, checked against brute-force versions of the same result."""

from __future__ import annotations

from pyspark.sql import functions as F

from retailcycle.functions import month_label
from retailcycle.plans import runs


def test_approx_cohort_retention_tracks_exact_counts(spark, data_root):
    path = f"{data_root}/sf0.01"
    exact = {(r[0], r[1]): r[2] for r in runs.cohort_retention(spark, path).collect()}
    approx = {(r[0], r[1]): r[2] for r in runs.approx_cohort_retention(spark, path).collect()}
    assert set(approx) == set(exact)
    for cell, n in exact.items():
        assert abs(approx[cell] - n) <= max(2.0, 0.05 * n), cell


def test_approx_monthly_active_customers_tracks_exact_counts(spark, data_root):
    path = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{path}/invoice_lines.parquet").filter(F.col("customer_id").isNotNull())
    exact = {
        r[0]: (r[1], r[2])
        for r in lines.groupBy(month_label("invoice_date").alias("m"))
        .agg(F.count_distinct("customer_id"), F.count(F.lit(1)))
        .collect()
    }
    got = {r["order_month"]: (r["active_customers"], r["line_count"]) for r in runs.approx_monthly_active_customers(spark, path).collect()}
    assert set(got) == set(exact)
    for month, (n, lines_n) in exact.items():
        assert got[month][1] == lines_n
        assert abs(got[month][0] - n) <= max(2.0, 0.05 * n), month


def test_sample_is_exact_size_repeatable_and_equals_brute_force(spark, data_root):
    path = f"{data_root}/sf0.1"
    n = 100_000
    sample = runs.sample_invoice_lines(spark, path).select("row_id").collect()
    ids = sorted(r["row_id"] for r in sample)
    assert len(ids) == n == len(set(ids))
    buyers = runs.stage_invoice_lines(spark, path).filter(F.col("customer_id").isNotNull())
    brute = (
        buyers.orderBy(F.xxhash64(F.lit(42), F.col("row_id")), F.col("row_id"))
        .limit(n)
        .select("row_id")
        .collect()
    )
    assert ids == sorted(r["row_id"] for r in brute)


def test_sample_of_small_table_keeps_every_buying_line(spark, data_root):
    path = f"{data_root}/odd"
    sample = runs.sample_invoice_lines(spark, path)
    buyers = runs.stage_invoice_lines(spark, path).filter(F.col("customer_id").isNotNull())
    assert sample.count() == buyers.count()
    assert sample.filter(F.col("customer_id").isNull()).count() == 0


def test_build_customers_and_products_have_one_row_per_key(spark, data_root):
    path = f"{data_root}/odd"
    clean = runs.clean_invoice_lines(spark, path)
    customers = runs.build_customers(spark, path)
    products = runs.build_products(spark, path)
    assert customers.count() == customers.select("customer_id").distinct().count()
    assert customers.count() == clean.select("customer_id").distinct().count()
    assert products.count() == products.select("product_id").distinct().count()
    assert products.count() == clean.select("stock_code").distinct().count()
