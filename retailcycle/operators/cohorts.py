"""Monthly acquisition cohorts: first-order month, months since, retention and its heat map.

A customer's cohort is the month of its first order.  Months since are whole
elapsed months from that first timestamp (see
:func:`retailcycle.functions.elapsed_months`), not a difference of calendar
months.  Retention is the share of the cohort active in each later month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcycle.functions import elapsed_months, half_up_ratio, money_sum, month_label
from retailcycle.operators.churn import order_revenue
from retailcycle.sources.warehouse import written

DEFAULT_MONTHS = tuple(range(25))


def cohort_activity(orders: DataFrame) -> DataFrame:
    """Every order tagged with its customer's ``cohort_month`` and ``month_number``.

    The first order date is a per-customer ``min`` aggregate, written and joined back on
    the customer id; adaptive execution splits the join partition of a customer
    with very many orders instead of sorting them all in one window task.
    """
    buying = orders.filter(F.col("customer_id").isNotNull()).select("customer_id", "order_date")
    first = buying.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    return buying.join(written(first, "first-orders"), "customer_id").select(
        "customer_id",
        month_label("_first").alias("cohort_month"),
        "order_date",
        elapsed_months("_first", "order_date").alias("month_number"),
    )


def _cells(activity: DataFrame) -> DataFrame:
    return (
        activity.select("cohort_month", "month_number", "customer_id")
        .distinct()
        .groupBy("cohort_month", "month_number")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )


def _with_month_zero(cells: DataFrame, value: str) -> DataFrame:
    size = cells.filter(F.col("month_number") == 0).select(
        "cohort_month", F.col(value).alias("_cohort_size")
    )
    return cells.join(size, "cohort_month")


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Active customers per (cohort, month since) and their share of the cohort (five decimals)."""
    cells = _with_month_zero(_cells(activity), "active_customers")
    return cells.select(
        "cohort_month",
        "month_number",
        "active_customers",
        half_up_ratio(F.col("active_customers"), F.col("_cohort_size")).alias("retention_rate"),
    )


def approx_cohort_retention(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Cohort retention with HyperLogLog++ distinct counts (relative error ``rsd``).

    The sketches merge across partitions, so no exact per-cell customer set is
    ever built; cells with at least one order are exactly those of the exact table.
    """
    cells = activity.groupBy("cohort_month", "month_number").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers")
    )
    return _with_month_zero(cells, "active_customers").select(
        "cohort_month",
        "month_number",
        "active_customers",
        F.try_divide(F.col("active_customers") * 100, F.col("_cohort_size")).alias("retention_rate"),
    )


def cohort_matrix(retention: DataFrame, months: Sequence[int] = DEFAULT_MONTHS) -> DataFrame:
    """One row per cohort, column ``mK`` = retention at month K to one decimal (halves to even).

    The month list is given, so ``pivot`` needs no extra job to find its columns;
    months outside it are dropped and missing cells stay null.
    """
    rate = F.bround(F.col("retention_rate").cast("decimal(38,5)"), 1).cast("double")
    wide = (
        retention.filter(F.col("month_number").isin(list(months)))
        .groupBy("cohort_month")
        .pivot("month_number", list(months))
        .agg(F.first(rate))
    )
    return wide.select("cohort_month", *[F.col(str(m)).alias(f"m{m}") for m in months])


def first_month_attrition(retention: DataFrame) -> DataFrame:
    """Per cohort: its size and the share not active in month 1 (null without a month-1 cell)."""
    per_cohort = retention.groupBy("cohort_month").agg(
        F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).alias("cohort_size"),
        F.max(F.when(F.col("month_number") == 1, F.col("retention_rate"))).alias("_month_one"),
    )
    return per_cohort.select(
        "cohort_month",
        "cohort_size",
        (F.lit(100).cast("decimal(10,5)") - F.col("_month_one").cast("decimal(10,5)"))
        .cast("double")
        .alias("attrition_rate"),
    )


def monthly_new_customers(orders: DataFrame) -> DataFrame:
    """Per ``yyyy-MM`` month of the order date: distinct ordering customers, how many
    of them placed their first order that month, and how many were returning.

    Both counts are two-stage aggregates (customer and month first, then the
    month), so a customer with very many orders is reduced before the shuffle
    by month; the join is on the month, one row per month on each side.
    """
    buying = orders.filter(F.col("customer_id").isNotNull())
    active = (
        buying.select(month_label("order_date").alias("order_month"), "customer_id")
        .distinct()
        .groupBy("order_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    new = (
        buying.groupBy("customer_id")
        .agg(F.min("order_date").alias("_first"))
        .groupBy(month_label("_first").alias("order_month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    joined = active.join(new, "order_month", "left")
    new_count = F.coalesce(F.col("new_customers"), F.lit(0))
    return joined.select(
        "order_month",
        "active_customers",
        new_count.cast("bigint").alias("new_customers"),
        (F.col("active_customers") - new_count).cast("bigint").alias("returning_customers"),
    )


def approx_monthly_active_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers and exact line count per ``yyyy-MM`` of invoice lines."""
    buying = lines.filter(F.col("customer_id").isNotNull())
    return buying.groupBy(month_label("invoice_date").alias("order_month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers"),
        F.count(F.lit(1)).alias("line_count"),
    )


__all__ = [
    "approx_cohort_retention",
    "approx_monthly_active_customers",
    "cohort_activity",
    "cohort_matrix",
    "cohort_retention",
    "first_month_attrition",
    "monthly_new_customers",
]


def lifetime_value_by_cohort(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Size, revenue and mean lifetime revenue of the customers who first ordered in each month."""
    buying = orders.filter(F.col("customer_id").isNotNull())
    customers = buying.join(order_revenue(items), "order_id", "left").groupBy("customer_id").agg(
        month_label(F.min("order_date")).alias("cohort_month"), F.sum("order_revenue").alias("_revenue")
    )
    totals = customers.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"), money_sum(F.coalesce("_revenue", F.lit(0))).alias("total_revenue")
    )
    return totals.withColumn("mean_revenue", F.col("total_revenue").cast("double") / F.col("cohort_size"))


# --- Reference SQL (DuckDB) over store_orders and invoice_lines.

COHORT_ACTIVITY_CTE = """
firsts AS (
    SELECT customer_id, min(order_date) AS first_date FROM store_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
),
cohort_activity AS (
    SELECT o.customer_id, strftime(f.first_date, '%Y-%m') AS cohort_month, o.order_date,
           (12 * (year(o.order_date) - year(f.first_date)) + month(o.order_date) - month(f.first_date)
            - CASE WHEN strftime(o.order_date, '%d%H%M%S.%f') < strftime(f.first_date, '%d%H%M%S.%f') THEN 1 ELSE 0 END
           )::INTEGER AS month_number
    FROM store_orders o JOIN firsts f ON f.customer_id = o.customer_id
),
cells AS (
    SELECT cohort_month, month_number, count(DISTINCT customer_id)::HUGEINT AS active
    FROM cohort_activity GROUP BY cohort_month, month_number
),
cohort_retention AS (
    SELECT c.cohort_month, c.month_number, c.active::BIGINT AS active_customers,
           ((2 * c.active * 10000000 + z.active) // (2 * z.active))::DOUBLE / 100000 AS retention_rate,
           ((2 * c.active * 10000000 + z.active) // (2 * z.active)) AS rate_units
    FROM cells c JOIN cells z ON z.cohort_month = c.cohort_month AND z.month_number = 0
)"""

COHORT_ACTIVITY_SQL = f"WITH {COHORT_ACTIVITY_CTE}\nSELECT customer_id, cohort_month, order_date, month_number FROM cohort_activity"

COHORT_RETENTION_SQL = f"""
WITH {COHORT_ACTIVITY_CTE}
SELECT cohort_month, month_number, active_customers, retention_rate FROM cohort_retention
"""

COHORT_MATRIX_SQL = f"""
WITH {COHORT_ACTIVITY_CTE},
rounded AS (
    SELECT cohort_month, month_number,
           (rate_units // 10000 + CASE WHEN rate_units % 10000 > 5000 THEN 1
                                       WHEN rate_units % 10000 = 5000 AND (rate_units // 10000) % 2 = 1 THEN 1
                                       ELSE 0 END)::DOUBLE / 10 AS r
    FROM cohort_retention
)
SELECT cohort_month,
       {", ".join(f"max(r) FILTER (WHERE month_number = {m}) AS m{m}" for m in range(25))}
FROM rounded GROUP BY cohort_month
"""

FIRST_MONTH_ATTRITION_SQL = f"""
WITH {COHORT_ACTIVITY_CTE}
SELECT cohort_month,
       max(active_customers) FILTER (WHERE month_number = 0) AS cohort_size,
       (10000000 - max(rate_units) FILTER (WHERE month_number = 1))::DOUBLE / 100000 AS attrition_rate
FROM cohort_retention GROUP BY cohort_month
"""

MONTHLY_NEW_CUSTOMERS_SQL = """
WITH buying AS (SELECT customer_id, order_date FROM store_orders WHERE customer_id IS NOT NULL),
active AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT customer_id)::BIGINT AS active_customers
    FROM buying GROUP BY 1
),
new AS (
    SELECT strftime(first_date, '%Y-%m') AS order_month, count(*)::BIGINT AS new_customers
    FROM (SELECT customer_id, min(order_date) AS first_date FROM buying GROUP BY customer_id) GROUP BY 1
)
SELECT a.order_month, a.active_customers, coalesce(n.new_customers, 0)::BIGINT AS new_customers,
       (a.active_customers - coalesce(n.new_customers, 0))::BIGINT AS returning_customers
FROM active a LEFT JOIN new n ON n.order_month = a.order_month
"""

LIFETIME_VALUE_BY_COHORT_SQL = """
WITH customers AS (
    SELECT o.customer_id, strftime(min(o.order_date), '%Y-%m') AS cohort_month, sum(i.price * i.quantity) AS revenue
    FROM store_orders o LEFT JOIN store_order_items i ON i.order_id = o.order_id
    WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id
)
SELECT cohort_month, count(*)::BIGINT AS cohort_size, CAST(sum(coalesce(revenue, 0)) AS DECIMAL(38,3)) AS total_revenue,
       CAST(sum(coalesce(revenue, 0)) AS DOUBLE) / count(*) AS mean_revenue
FROM customers GROUP BY cohort_month
"""
