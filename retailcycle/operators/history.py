"""How churn and second purchases developed over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcycle.functions import half_up_ratio, with_scalars


def _month_number(date: Column | str) -> Column:
    return F.year(date) * 12 + F.month(date)


def churn_history(orders: DataFrame, inactive_days: int = 90) -> DataFrame:
    """Customers, churned customers and the changes since the month before, at the end of every month.

    The last row is dated by the latest order instead of the month's end.  Each gap between
    two order dates of a customer gives at most one month in which it is lost and one in
    which it is won back, so the history is a running total of these events and customers
    are never paired with months.  A customer has at most one entry for each calendar day,
    however many orders it places.
    """
    span = orders.agg(F.to_date(F.min("order_date")).alias("_first"), F.to_date(F.max("order_date")).alias("_last"))
    days = with_scalars(
        orders.filter("customer_id is not null")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set(F.to_date("order_date"))).alias("_days")),
        span.select("_last"),
    )
    gaps = days.select("customer_id", "_last", F.posexplode("_days").alias("_at", "_day"), F.get("_days", F.col("_at") + 1).alias("_next"))
    lost_on = F.date_add("_day", inactive_days + 1)
    # Months end after the dates in them, and the last row after all dates.
    idle = gaps.withColumn("_lost", F.when(lost_on <= F.col("_last"), _month_number(lost_on))).withColumn("_back", _month_number("_next"))
    churned = idle.filter(F.col("_lost") < F.coalesce("_back", F.lit(1 << 30)))
    events = churned.select("customer_id", F.explode(F.array(
        F.struct(F.col("_lost").alias("month"), F.lit(1).alias("change")), F.struct(F.col("_back").alias("month"), F.lit(-1).alias("change"))
    )).alias("_event")).filter("_event.month is not null")
    # Won back and lost again before the month ends: nothing changed between the two rows.
    changes = events.groupBy("customer_id", "_event.month").agg(F.sum("_event.change").alias("change"))
    per_month = (
        changes.select("month", "change", F.lit(0).alias("new"))
        .unionByName(days.select(_month_number(F.col("_days")[0]).alias("month"), F.lit(0).alias("change"), F.lit(1).alias("new")))
        .groupBy("month")
        .agg(F.count_if(F.col("change") > 0).alias("lost_customers"), F.count_if(F.col("change") < 0).alias("won_back_customers"), F.sum("new").alias("_new"))
    )
    months = span.filter("_first is not null").select(
        F.explode(F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"), F.expr("interval 1 month"))).alias("_month"), "_last"
    )
    # One row for each calendar month.
    so_far = Window.orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = lambda name: F.coalesce(name, F.lit(0))
    rows = months.join(per_month, _month_number("_month") == F.col("month"), "left").select(
        F.least(F.last_day("_month"), "_last").alias("as_of_date"),
        known("lost_customers").alias("lost_customers"), known("won_back_customers").alias("won_back_customers"), known("_new").alias("_new"),
    )
    return rows.select(
        "as_of_date",
        F.sum("_new").over(so_far).alias("total_customers"),
        F.sum(F.col("lost_customers") - F.col("won_back_customers")).over(so_far).alias("churned_customers"),
        "lost_customers",
        "won_back_customers",
    ).withColumn("churn_rate", half_up_ratio(F.col("churned_customers"), F.col("total_customers")))


def second_purchase_curve(orders: DataFrame) -> DataFrame:
    """Share of first-time buyers who ordered again within so many days, by the product-limit estimate.

    An order is one ``order_id`` of a customer, dated by its earliest row.  Customers with a
    single order count as at risk until the data ends.  Only the two earliest orders of a
    customer are kept while its rows are aggregated.
    """
    end = orders.agg(F.max("order_date").alias("_end"))
    buying = orders.filter("customer_id is not null")
    dated = buying.groupBy("customer_id", "order_id").agg(F.min("order_date").alias("_date"))
    first = dated.groupBy("customer_id").agg(F.min(F.struct("_date", "order_id")).alias("_first"), F.count("*").alias("_orders"))
    repeat = first.filter("_orders > 1").select("customer_id", "_first")
    later = dated.join(repeat, "customer_id").filter(F.struct("_date", "order_id") > F.col("_first"))
    second = later.groupBy("customer_id").agg(F.min("_date").alias("_second"))
    waits = with_scalars(first.join(second, "customer_id", "left"), end).select(
        F.datediff(F.to_date(F.coalesce("_second", "_end")), F.to_date("_first._date")).alias("days_since_first"),
        F.col("_second").isNotNull().alias("_returned"),
    )
    per_day = waits.groupBy("days_since_first").agg(F.count("*").alias("_waits"), F.count_if("_returned").alias("returned"))
    # One row for each number of days up to the span of the data.
    from_here = Window.orderBy("days_since_first").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.orderBy("days_since_first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = per_day.withColumn("at_risk", F.sum("_waits").over(from_here)).filter("returned > 0")
    stay = F.collect_list(1 - F.col("returned") / F.col("at_risk")).over(so_far)
    return curve.select(
        "days_since_first", "at_risk", "returned", (100 * (1 - F.aggregate(stay, F.lit(1.0), lambda a, b: a * b))).alias("returned_share")
    )


# --- Reference SQL (DuckDB) over store_orders.

CHURN_HISTORY_SQL = """
WITH months AS (
    SELECT least(last_day(CAST(m AS DATE)), (SELECT CAST(max(order_date) AS DATE) FROM store_orders)) AS as_of_date
    FROM generate_series((SELECT date_trunc('month', min(order_date)) FROM store_orders), (SELECT max(order_date) FROM store_orders), INTERVAL 1 MONTH) t(m)
),
status AS (
    SELECT m.as_of_date, o.customer_id, date_diff('day', CAST(max(o.order_date) AS DATE), m.as_of_date) > 90 AS churned
    FROM months m JOIN store_orders o ON CAST(o.order_date AS DATE) <= m.as_of_date AND o.customer_id IS NOT NULL
    GROUP BY m.as_of_date, o.customer_id
),
compared AS (
    SELECT *, coalesce(lag(churned) OVER (PARTITION BY customer_id ORDER BY as_of_date), false) AS before FROM status
),
counted AS (
    SELECT m.as_of_date, count(customer_id)::BIGINT AS total_customers,
           count(*) FILTER (churned)::BIGINT AS churned_customers,
           count(*) FILTER (churned AND NOT before)::BIGINT AS lost_customers,
           count(*) FILTER (before AND NOT churned)::BIGINT AS won_back_customers
    FROM months m LEFT JOIN compared c ON c.as_of_date = m.as_of_date GROUP BY m.as_of_date
)
SELECT *, CASE WHEN total_customers > 0
    THEN ((2 * churned_customers::HUGEINT * 10000000 + total_customers) // (2 * total_customers::HUGEINT))::DOUBLE / 100000 END AS churn_rate
FROM counted
"""

SECOND_PURCHASE_CURVE_SQL = """
WITH placed AS (
    SELECT customer_id, order_id, min(order_date) AS order_date FROM store_orders WHERE customer_id IS NOT NULL GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS place FROM placed),
waits AS (
    SELECT date_diff('day', CAST(a.order_date AS DATE), CAST(coalesce(b.order_date, (SELECT max(order_date) FROM store_orders)) AS DATE))::INTEGER AS days,
           b.order_date IS NOT NULL AS again
    FROM numbered a LEFT JOIN numbered b ON b.customer_id = a.customer_id AND b.place = 2 WHERE a.place = 1
),
counted AS (SELECT days, (SELECT count(*) FROM waits w WHERE w.days >= d.days) AS at_risk, count(*) FILTER (again) AS returned FROM waits d GROUP BY days)
SELECT days AS days_since_first, at_risk, returned, 100 * (1 - product(1 - returned / at_risk) OVER (ORDER BY days)) AS returned_share
FROM counted WHERE returned > 0
"""
