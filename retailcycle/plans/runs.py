"""Ready-to-run analyses over a data folder.

Every function here takes a ``SparkSession`` and the folder that holds the
input tables (``invoice_lines``, ``buyers``, ``catalog``, ``store_orders`` and
``store_order_items`` as Parquet) and returns the analysis as a DataFrame.
Functions whose job includes writing results write them through a
:class:`~retailcycle.sources.warehouse.TableStore` under the session's
warehouse root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcycle.operators import baskets, cancellations, churn, cohorts, history, normalize, quality, reports, rfm, sales, staging
from retailcycle.plans import jobs
from retailcycle.sources.tables import StoreTables, read_invoice_lines
from retailcycle.sources.warehouse import TableStore


def _tables(spark: SparkSession, data_dir: str) -> StoreTables:
    return StoreTables.load(spark, data_dir)


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_invoice_lines(read_invoice_lines(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_lines(quality.label_cleaning_steps(_staged(spark, data_dir)))


def _clean_unnumbered(spark: SparkSession, data_dir: str) -> DataFrame:
    order = (*staging.LOAD_ORDER, *staging.TIE_BREAK)
    return quality.clean_unnumbered_lines(read_invoice_lines(spark, data_dir), order)


# --- invoice lines: staging, quality, cleaning, normalisation -------------------------


def stage_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw lines and write the staging table; returns the written table."""
    return jobs.stage_and_save(read_invoice_lines(spark, data_dir), TableStore(spark))


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and clean the raw lines, writing cleaned lines, quarantine and audit; returns the cleaned lines."""
    store = TableStore(spark)
    clean, _ = jobs.clean_and_save(jobs.stage_and_save(read_invoice_lines(spark, data_dir), store), store)
    return clean


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cleaning_audit(staging.standardize_codes(read_invoice_lines(spark, data_dir)))


def profile_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.profile_table(read_invoice_lines(spark, data_dir))


def sample_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.sample_lines(_staged(spark, data_dir))


def guest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.guest_lines(_staged(spark, data_dir))


def multi_country_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.multi_country_customers(read_invoice_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(_staged(spark, data_dir))


def duplicate_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(staging.standardize_codes(read_invoice_lines(spark, data_dir)), quality.LINE_KEY)


def cancellations_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cancellations_by_product(read_invoice_lines(spark, data_dir))


def late_loaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_loaded_lines(read_invoice_lines(spark, data_dir))


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.build_customers(_clean_unnumbered(spark, data_dir))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.build_products(_clean_unnumbered(spark, data_dir))


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.build_orders(_clean_unnumbered(spark, data_dir))


def build_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.build_order_items(_clean(spark, data_dir))


def normalize_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.normalize_store_tables(read_invoice_lines(spark, data_dir), TableStore(spark))


def refresh_store_tables(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2011, 11, 1)) -> DataFrame:
    """Build the store tables from the lines loaded before ``cutoff``, then refresh them with all later ones."""
    raw = read_invoice_lines(spark, data_dir)
    jobs.normalize_store_tables(raw.filter(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")), TableStore(spark))
    return jobs.refresh_store_tables(raw, TableStore(spark))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.match_cancellations(quality.label_cleaning_steps(_staged(spark, data_dir)))


def export_invoice_lines_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.export_invoice_lines_csv(_staged(spark, data_dir), TableStore(spark))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.approx_monthly_active_customers(read_invoice_lines(spark, data_dir))


# --- store tables: keys and sales --------------------------------------------------------


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.check_constraints(t.customers, t.products, t.orders, t.items)


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.enforce_constraints(_tables(spark, data_dir), TableStore(spark))


def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_order_keys(_tables(spark, data_dir).orders)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sales.table_counts(t.customers, t.orders, t.products, t.items)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.total_revenue(_tables(spark, data_dir).items)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sales.monthly_sales(t.orders, t.items)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend, also written as a headed CSV report in date order."""
    t = _tables(spark, data_dir)
    trend = reports.monthly_trend(sales.monthly_sales(t.orders, t.items))
    TableStore(spark).save_csv(trend, "monthly_trend", [_month_order()])
    return trend


def _month_order():
    from pyspark.sql import functions as F

    return F.to_date(F.concat(F.lit("01-"), F.col("order_month")), "dd-MM-yyyy")


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.monthly_seasonality(sales.monthly_sales(t.orders, t.items))


def order_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sales.order_count_distribution(t.customers, t.orders)


def order_count_long(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.order_count_long(sales.order_count_distribution(t.customers, t.orders))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sales.top_customers(t.orders, t.items)


def top_customers_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sales.top_customers_leaderboard(t.orders, t.items)


def lowest_revenue_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sales.lowest_revenue_products(t.products, t.items)


def top_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sales.top_products_by_quantity(t.products, t.items)


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sales.top_products_by_revenue(t.products, t.items)


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sales.top_products_by_units(t.products, t.items)


def rfm_segment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segment_ranking(rfm_summary(spark, data_dir))


def customer_lifetime_value_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return cohorts.lifetime_value_by_cohort(t.orders, t.items)


def order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_values(_tables(spark, data_dir).items)


def order_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sales.order_value_stats(t.orders, t.items)


def order_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_value_segments(_tables(spark, data_dir).items)


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_value_outliers(sales.order_values(_tables(spark, data_dir).items))


def order_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_value_histogram(sales.order_values(_tables(spark, data_dir).items))


def average_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.average_basket_size(_tables(spark, data_dir).items)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.basket_size_distribution(_tables(spark, data_dir).items)


def large_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.large_orders(_tables(spark, data_dir).items)


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sales.country_revenue(t.customers, t.orders, t.items)


def top_country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.top_country_share(sales.country_revenue(t.customers, t.orders, t.items))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.revenue_reconciliation(
        t.items,
        sales.monthly_sales(t.orders, t.items),
        sales.country_revenue(t.customers, t.orders, t.items),
        rfm.rfm_summary(rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(t.orders, t.items)))),
    )


def sales_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.sales_exploration_report(_tables(spark, data_dir), TableStore(spark))


# --- churn, cadence and value ----------------------------------------------------------


def customer_churn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.customer_churn_status(_tables(spark, data_dir).orders)


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return churn.churn_rate(t.customers, t.orders)


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return churn.customers_without_orders(t.customers, t.orders)


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return churn.repeat_purchase_rate(t.customers, t.orders)


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.purchase_intervals(_tables(spark, data_dir).orders)


def customer_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.customer_cadence(_tables(spark, data_dir).orders)


def cadence_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.cadence_segments(_tables(spark, data_dir).orders)


def average_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.average_purchase_interval(_tables(spark, data_dir).orders)


def churn_by_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_by_order_count(_tables(spark, data_dir).orders)


def churn_segment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_segment_ranking(churn.churn_by_order_count(_tables(spark, data_dir).orders))


def customer_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return churn.customer_value_tiers(t.orders, t.items)


def churn_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return churn.churn_by_value(t.orders, t.items)


def churned_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return churn.churned_customer_revenue(t.orders, t.items)


def churned_revenue_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return churn.churned_revenue_segments(churn.churned_customer_revenue(t.orders, t.items))


def churned_revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return reports.churned_revenue_histogram(churn.churned_customer_revenue(t.orders, t.items))


def churn_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return churn.churn_by_country(t.customers, t.orders)


def product_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return churn.product_churn(t.products, t.orders, t.items)


def top_churn_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return churn.top_churn_products(churn.product_churn(t.products, t.orders, t.items))


def early_warning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.early_warning_customers(_tables(spark, data_dir).orders)


def second_purchase_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.second_purchase_targets(_tables(spark, data_dir).orders)


def first_purchase_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return churn.first_purchase_risk(t.products, t.orders, t.items)


def churn_reports_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.churn_reports_bundle(_tables(spark, data_dir), TableStore(spark))


def churn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.churn_history(_tables(spark, data_dir).orders)


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.second_purchase_curve(_tables(spark, data_dir).orders)


def predict_customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return jobs.predict_customer_churn(t.orders, t.items, TableStore(spark))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_bought_together(_tables(spark, data_dir).items)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.recommend_products(_tables(spark, data_dir), TableStore(spark))


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.forecast_product_demand(_tables(spark, data_dir), TableStore(spark))


def churn_by_first_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return churn.churn_by_first_product(t.orders, t.items)


def retention_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.retention_campaigns(_tables(spark, data_dir), TableStore(spark))


# --- RFM and cohorts -------------------------------------------------------------------


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rfm.rfm_metrics(t.orders, t.items)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rfm.rfm_scores(rfm.rfm_metrics(t.orders, t.items))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(t.orders, t.items)))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_summary(rfm_segments(spark, data_dir))


def rfm_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_revenue_share(rfm_summary(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_activity(_tables(spark, data_dir).orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(cohort_activity(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_matrix(cohort_retention(spark, data_dir))


def first_month_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.first_month_attrition(cohort_retention(spark, data_dir))


def monthly_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.monthly_new_customers(_tables(spark, data_dir).orders)


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.approx_cohort_retention(cohort_activity(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ordering customer, also written as the profile table."""
    t = _tables(spark, data_dir)
    profile = reports.customer_profile(
        churn.customer_churn_status(t.orders),
        t.orders,
        cohorts.cohort_activity(t.orders),
        churn.customer_value_tiers(t.orders, t.items),
        rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(t.orders, t.items))),
    )
    return TableStore(spark).save(profile, "customer_profile")
