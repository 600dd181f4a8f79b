"""Chart-ready report tables: trends, distributions, leaderboards, shares and reconciliations.

These tables are what the charts of the churn study plot; they are computed on
Spark from the analysis results, so only a few rows per report ever leave the
cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcycle.functions import double_ratio, half_even_ratio_decimal, money_sum, thousands, with_scalars
from retailcycle.operators import churn as _churn
from retailcycle.operators import rfm as _rfm
from retailcycle.operators import sales as _sales


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Monthly orders and revenue in thousands (two decimals, exact halves to even)."""
    return monthly.select("order_month", "total_orders", thousands(F.col("total_revenue")).alias("revenue_thousands"))


def order_count_long(distribution: DataFrame) -> DataFrame:
    """The one-row order-count distribution as four labelled rows."""
    renamed = distribution.select(
        F.col("customers_with_1_order").alias("1 order"),
        F.col("customers_with_2_to_5_orders").alias("2-5 orders"),
        F.col("customers_with_6_to_10_orders").alias("6-10 orders"),
        F.col("customers_with_more_than_10_orders").alias(">10 orders"),
    )
    return renamed.unpivot([], renamed.columns, "purchase_category", "customers")


def order_value_outliers(values: DataFrame, cap: int = 1000) -> DataFrame:
    """Size of the order-value tail above ``cap`` that the histogram leaves out."""
    v = F.col("order_value")
    return values.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.max(v).alias("max_order_value"),
        F.count_if(v > cap).alias("orders_above_cap"),
    )


def histogram(values: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the non-null ``column`` values, like ``numpy.histogram``.

    Edges run from the minimum m to the maximum M (m - 0.5 to M + 0.5 when they
    are equal); bin i covers ``[m + (i-1)w, m + iw)`` and the last bin also holds
    M.  A value's bin is estimated from ``(v - m) / w`` and corrected against the
    two neighbouring edges, so it agrees with the edges themselves.  Empty bins
    are kept; there are no rows when there are no values.
    """
    v = F.col(column).cast("double")
    present = values.select(v.alias("_v")).filter(F.col("_v").isNotNull())
    stats = present.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi")).filter(F.col("_lo").isNotNull())
    stats = stats.select(
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo_edge"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi_edge"),
    ).withColumn("_w", (F.col("_hi_edge") - F.col("_lo_edge")) / bins)

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("_hi_edge")).otherwise(F.col("_lo_edge") + i * F.col("_w"))

    guess = F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo_edge")) / F.col("_w")).cast("int") + 1, F.lit(1)), F.lit(bins))
    placed = with_scalars(present, stats).withColumn("_g", guess)
    lower, upper = edge(F.col("_g") - 1), edge(F.col("_g"))
    placed = placed.withColumn(
        "bin",
        F.when((F.col("_v") < lower) & (F.col("_g") > 1), F.col("_g") - 1)
        .when((F.col("_v") >= upper) & (F.col("_g") < bins), F.col("_g") + 1)
        .otherwise(F.col("_g"))
        .cast("int"),
    )
    counts = placed.groupBy("bin").agg(F.count(F.lit(1)).alias("row_count"))
    frame = with_scalars(
        values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), stats
    ).filter(F.col("_lo_edge").isNotNull())
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            edge(F.col("bin") - 1).alias("lower_edge"),
            edge(F.col("bin")).alias("upper_edge"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        )
        .orderBy("bin")
    )


def order_value_histogram(values: DataFrame, cap: int = 1000, bins: int = 30) -> DataFrame:
    """Histogram of order values up to and including ``cap``."""
    return histogram(values.filter(F.col("order_value") <= cap), "order_value", bins)


def churned_revenue_histogram(churned_revenue: DataFrame, cap: int = 1000, bins: int = 30) -> DataFrame:
    """Histogram of churned customers' lifetime revenue strictly below ``cap``."""
    return histogram(churned_revenue.filter(F.col("customer_revenue") < cap), "customer_revenue", bins)


def top_country_share(countries: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest countries' revenue in thousands and their share of those ``n``.

    Shares are computed on the rounded thousands and rounded to one decimal with
    exact halves to even, so they add up to about 100.
    """
    top = countries.orderBy(F.col("country_revenue").desc_nulls_last(), F.col("country").asc_nulls_last()).limit(n)
    rounded = top.select(
        "country",
        F.bround(F.col("country_revenue").cast("decimal(38,3)") / F.lit(1000), 2).cast("decimal(38,2)").alias("_k"),
    )
    total = Window.partitionBy()
    return rounded.select(
        "country",
        F.col("_k").cast("double").alias("revenue_thousands"),
        half_even_ratio_decimal(F.col("_k"), F.sum("_k").over(total), scale=1, unit_scale=2)
        .cast("double")
        .alias("share_percentage"),
    )


def monthly_seasonality(monthly: DataFrame) -> DataFrame:
    """Each month's orders and revenue as a multiple of the monthly mean (the seasonal peak).

    The means come from exact sums divided once, so the result does not depend
    on the order in which months are added up.
    """
    every = Window.partitionBy()
    mean_orders = F.sum("total_orders").over(every).cast("double") / F.count(F.lit(1)).over(every)
    mean_revenue = F.try_divide(F.sum("total_revenue").over(every).cast("double"), F.count("total_revenue").over(every))
    return monthly.select(
        "order_month",
        "total_orders",
        "total_revenue",
        F.when(mean_orders != 0, double_ratio(F.col("total_orders"), mean_orders)).alias("orders_vs_average"),
        F.when(mean_revenue != 0, double_ratio(F.col("total_revenue"), mean_revenue)).alias("revenue_vs_average"),
    )


def revenue_reconciliation(items_total: DataFrame, monthly: DataFrame, countries: DataFrame, rfm: DataFrame) -> DataFrame:
    """Total revenue as four reports see it, one row per report.

    The item total counts every item; the monthly and country totals count items
    once per matching order row (and per listing of the customer); the RFM total
    counts only customers' paired items.  Differences point at orphan items and
    repeated keys.
    """
    def one(df: DataFrame, source: str, expr: Column) -> DataFrame:
        return df.agg(expr.cast("decimal(38,3)").alias("revenue")).select(F.lit(source).alias("source"), "revenue")

    return (
        one(items_total, "items", money_sum(F.col("price") * F.col("quantity")))
        .unionByName(one(monthly, "monthly", money_sum(F.col("total_revenue"))))
        .unionByName(one(countries, "country", money_sum(F.col("country_revenue"))))
        .unionByName(one(rfm, "rfm", F.max("overall_revenue")))
    )


def customer_profile(
    status: DataFrame,
    orders: DataFrame,
    activity: DataFrame,
    tiers: DataFrame,
    segments: DataFrame,
) -> DataFrame:
    """One row per ordering customer: churn, order count, cohort, revenue, value tier and RFM segment.

    Every input is one row per customer (or reduced to it by aggregation), so
    the joins are on a unique key and stay balanced.
    """
    counts = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count")
    )
    cohorts = activity.groupBy("customer_id").agg(F.min("cohort_month").alias("cohort_month"))
    return (
        status.join(counts, "customer_id", "left")
        .join(cohorts, "customer_id", "left")
        .join(tiers.select("customer_id", "customer_revenue", "customer_value_segment"), "customer_id", "left")
        .join(segments.select("customer_id", "rfm_segment"), "customer_id", "left")
        .select(
            "customer_id",
            "last_order_date",
            "churn_status",
            "order_count",
            "cohort_month",
            "customer_revenue",
            "customer_value_segment",
            "rfm_segment",
        )
    )


# --- Reference SQL (DuckDB).  Built on the sales, churn, RFM and cohort reference queries.

MONTHLY_TREND_SQL = f"""
WITH m AS ({_sales.MONTHLY_SALES_SQL}),
s AS (SELECT order_month, total_orders, (total_revenue * 1000)::HUGEINT AS a FROM m)
SELECT order_month, total_orders,
       sign(a) * (abs(a) // 10000 + CASE WHEN abs(a) % 10000 > 5000 THEN 1
                                         WHEN abs(a) % 10000 = 5000 AND (abs(a) // 10000) % 2 = 1 THEN 1
                                         ELSE 0 END)::DOUBLE / 100 AS revenue_thousands
FROM s
"""

ORDER_COUNT_LONG_SQL = f"""
WITH d AS ({_sales.ORDER_COUNT_DISTRIBUTION_SQL})
SELECT '1 order' AS purchase_category, customers_with_1_order AS customers FROM d
UNION ALL SELECT '2-5 orders', customers_with_2_to_5_orders FROM d
UNION ALL SELECT '6-10 orders', customers_with_6_to_10_orders FROM d
UNION ALL SELECT '>10 orders', customers_with_more_than_10_orders FROM d
"""

ORDER_VALUE_OUTLIERS_SQL = f"""
WITH v AS ({_sales.ORDER_VALUES_SQL})
SELECT count(*)::BIGINT AS total_orders, max(order_value) AS max_order_value,
       count(*) FILTER (WHERE order_value > 1000)::BIGINT AS orders_above_cap
FROM v
"""


def histogram_sql(values_sql: str, column: str, keep: str, bins: int = 30) -> str:
    """Reference SQL of an equal-width histogram: a value's bin counts the inner edges at or below it."""
    return f"""
WITH src AS ({values_sql}),
vals AS (SELECT {column}::DOUBLE AS v FROM src WHERE {column} IS NOT NULL AND {keep}),
st AS (
    SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM vals HAVING count(*) > 0
),
edges AS (
    SELECT i, lo + i * ((hi - lo) / {bins}) AS e FROM st, range(1, {bins}) t(i)
),
placed AS (
    SELECT 1 + (SELECT count(*) FROM edges WHERE e <= v) AS bin FROM vals
),
bins AS (SELECT b::INTEGER AS bin FROM st, range(1, {bins + 1}) t(b))
SELECT bins.bin,
       CASE WHEN bins.bin = 1 THEN st.lo ELSE st.lo + (bins.bin - 1) * ((st.hi - st.lo) / {bins}) END AS lower_edge,
       CASE WHEN bins.bin = {bins} THEN st.hi ELSE st.lo + bins.bin * ((st.hi - st.lo) / {bins}) END AS upper_edge,
       (SELECT count(*) FROM placed p WHERE p.bin = bins.bin)::BIGINT AS row_count
FROM bins, st
ORDER BY bins.bin
"""


ORDER_VALUE_HISTOGRAM_SQL = histogram_sql(_sales.ORDER_VALUES_SQL, "order_value", "order_value <= 1000")

CHURNED_REVENUE_HISTOGRAM_SQL = histogram_sql(
    _churn.CHURNED_CUSTOMER_REVENUE_SQL, "customer_revenue", "customer_revenue < 1000"
)

TOP_COUNTRY_SHARE_SQL = f"""
WITH c AS ({_sales.COUNTRY_REVENUE_SQL}),
top AS (SELECT country, country_revenue FROM c ORDER BY country_revenue DESC NULLS LAST, country NULLS LAST LIMIT 5),
k AS (
    SELECT country, (country_revenue * 1000)::HUGEINT AS a FROM top
),
r AS (
    SELECT country, sign(a) * (abs(a) // 10000 + CASE WHEN abs(a) % 10000 > 5000 THEN 1
                                                     WHEN abs(a) % 10000 = 5000 AND (abs(a) // 10000) % 2 = 1 THEN 1
                                                     ELSE 0 END) AS cents
    FROM k
),
s AS (SELECT country, cents, abs(cents) * 1000 AS n, abs(sum(cents) OVER ()) AS d,
             sign(cents) * sign(sum(cents) OVER ()) AS sg FROM r),
q AS (SELECT *, CASE WHEN d IS NULL OR d = 0 THEN NULL ELSE n // d END AS q FROM s)
SELECT country, cents::DOUBLE / 100 AS revenue_thousands,
       sg * (q + CASE WHEN 2 * (n - q * d) > d THEN 1 WHEN 2 * (n - q * d) = d AND q % 2 = 1 THEN 1 ELSE 0 END)::DOUBLE / 10
           AS share_percentage
FROM q
"""

MONTHLY_SEASONALITY_SQL = f"""
WITH m AS ({_sales.MONTHLY_SALES_SQL}),
w AS (
    SELECT *, sum(total_orders) OVER ()::DOUBLE / count(*) OVER () AS mo,
           CASE WHEN count(total_revenue) OVER () = 0 THEN NULL
                ELSE sum(total_revenue) OVER ()::DOUBLE / count(total_revenue) OVER () END AS mr
    FROM m
)
SELECT order_month, total_orders, total_revenue,
       CASE WHEN mo = 0 THEN NULL ELSE total_orders::DOUBLE / mo END AS orders_vs_average,
       CASE WHEN mr IS NULL OR mr = 0 THEN NULL ELSE total_revenue::DOUBLE / mr END AS revenue_vs_average
FROM w
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH {_rfm.RFM_METRICS_CTE}
SELECT 'items' AS source, CAST(sum(price * quantity) AS DECIMAL(38,3)) AS revenue FROM store_order_items
UNION ALL SELECT 'monthly', CAST(sum(total_revenue) AS DECIMAL(38,3)) FROM ({_sales.MONTHLY_SALES_SQL})
UNION ALL SELECT 'country', CAST(sum(country_revenue) AS DECIMAL(38,3)) FROM ({_sales.COUNTRY_REVENUE_SQL})
UNION ALL SELECT 'rfm', max(overall_revenue) FROM rfm_summary
"""

CUSTOMER_PROFILE_SQL = f"""
WITH {_rfm.RFM_METRICS_CTE},
{_churn.CUSTOMER_STATUS_CTE.replace("end_of_data AS", "end_of_data_2 AS").replace("FROM end_of_data)", "FROM end_of_data_2)")},
{_churn.CUSTOMER_REVENUE_CTE.replace("order_revenue AS", "order_revenue_2 AS").replace("JOIN order_revenue r", "JOIN order_revenue_2 r")},
tiers AS (
    SELECT customer_id, customer_revenue,
           CASE ntile(3) OVER (ORDER BY customer_revenue ASC NULLS FIRST, customer_id)
                WHEN 1 THEN 'Low Value' WHEN 2 THEN 'Medium Value' ELSE 'High Value' END AS customer_value_segment
    FROM customer_revenue
),
counts AS (SELECT customer_id, count(*)::BIGINT AS order_count FROM store_orders WHERE customer_id IS NOT NULL GROUP BY 1),
cohorts AS (SELECT customer_id, strftime(min(order_date), '%Y-%m') AS cohort_month
            FROM store_orders WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT s.customer_id, s.last_order_date, s.churn_status, c.order_count, h.cohort_month,
       t.customer_revenue, t.customer_value_segment, g.rfm_segment
FROM customer_status s
LEFT JOIN counts c ON c.customer_id = s.customer_id
LEFT JOIN cohorts h ON h.customer_id = s.customer_id
LEFT JOIN tiers t ON t.customer_id = s.customer_id
LEFT JOIN rfm_segments g ON g.customer_id = s.customer_id
"""
