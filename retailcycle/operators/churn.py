"""Customer churn, purchase cadence and customer value.

A customer has churned when more than ``inactive_days`` calendar days (90 by
default) lie between the date of its last order and the end of the data, the
latest order date of all orders.  Passing ``as_of`` fixes the end date instead
and ignores orders after it.

Every per-customer result is a ``groupBy`` aggregate, so a customer that owns
a large share of the orders is reduced by partial aggregation before any
shuffle.  The end date is a one-row aggregate joined by broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcycle.functions import (
    calendar_days,
    first_match_band,
    half_up_ratio,
    money_sum,
    revenue,
    with_scalars,
)
from retailcycle.operators.ranking import with_ntile, with_previous

CHURNED = "Churned"
ACTIVE = "Active"
VALUE_TIERS = ("Low Value", "Medium Value", "High Value")


def _until(orders: DataFrame, as_of: _dt.datetime | None) -> DataFrame:
    if as_of is None:
        return orders
    return orders.filter(F.col("order_date") <= F.lit(as_of).cast("timestamp_ntz"))


def end_of_data(orders: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """One row, ``end_date``: ``as_of`` when given, else the latest order date of all orders."""
    if as_of is not None:
        return orders.sparkSession.range(1).select(F.lit(as_of).cast("timestamp_ntz").alias("end_date"))
    return orders.agg(F.max("order_date").alias("end_date"))


def churn_status(last_date: Column, end_date: Column, inactive_days: int) -> Column:
    """``Churned`` when more than ``inactive_days`` calendar days separate the two dates."""
    return F.when(calendar_days(last_date, end_date) > inactive_days, CHURNED).otherwise(ACTIVE)


def churn_rates(churned: Column, total: Column) -> list[Column]:
    """``churn_rate`` and ``retention_rate`` in percent, half away from zero to five decimals."""
    return [
        half_up_ratio(churned, total).alias("churn_rate"),
        half_up_ratio(total - churned, total).alias("retention_rate"),
    ]


def order_revenue(items: DataFrame) -> DataFrame:
    """``order_id, order_revenue``: exact revenue per order id; null when every price is null."""
    return items.groupBy("order_id").agg(money_sum(revenue()).alias("order_revenue"))


def customer_churn_status(
    orders: DataFrame, inactive_days: int = 90, as_of: _dt.datetime | None = None
) -> DataFrame:
    """``customer_id, last_order_date, churn_status`` for every customer with an order."""
    orders = _until(orders, as_of)
    last = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
    )
    return with_scalars(last, end_of_data(orders, as_of)).select(
        "customer_id",
        "last_order_date",
        churn_status(F.col("last_order_date"), F.col("end_date"), inactive_days).alias("churn_status"),
    )


def churn_rate(
    customers: DataFrame, orders: DataFrame, inactive_days: int = 90, as_of: _dt.datetime | None = None
) -> DataFrame:
    """Headline churn: churned customers over **all** rows of the customer table.

    Listed customers without orders count as retained, and churned customers
    missing from the list still count as churned.
    """
    total = customers.agg(F.count(F.lit(1)).alias("total_customers"))
    churned = customer_churn_status(orders, inactive_days, as_of).agg(
        F.count_if(F.col("churn_status") == CHURNED).alias("churn_customers")
    )
    return with_scalars(total, churned).select(
        "total_customers",
        "churn_customers",
        *churn_rates(F.col("churn_customers"), F.col("total_customers")),
    )


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``customers_with_0_orders``: rows of the customer list whose id has no order."""
    ordering = orders.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return customers.join(ordering, "customer_id", "left_anti").agg(
        F.count(F.lit(1)).alias("customers_with_0_orders")
    )


def orders_per_listed_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``customer_id, order_count``: order rows times list rows per customer id (the join's pair count).

    Both sides are counted per customer before the join, so a customer with
    many orders never multiplies rows in a shuffle.
    """
    per_order = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    per_list = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_listed"))
    return per_order.join(per_list, "customer_id").select(
        "customer_id", (F.col("_orders") * F.col("_listed")).alias("order_count")
    )


def repeat_purchase_rate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of listed, ordering customers with more than one order."""
    counts = orders_per_listed_customer(customers, orders)
    summary = counts.agg(
        F.count_if(F.col("order_count") == 1).alias("customers_with_1_order"),
        F.count_if(F.col("order_count") > 1).alias("customers_with_multiple_orders"),
    )
    return summary.select(
        "customers_with_1_order",
        "customers_with_multiple_orders",
        half_up_ratio(
            F.col("customers_with_multiple_orders"),
            F.col("customers_with_1_order") + F.col("customers_with_multiple_orders"),
        ).alias("retention_percentage"),
    )


def purchase_intervals(orders: DataFrame) -> DataFrame:
    """Calendar days between each order and the same customer's previous order.

    Orders are taken per customer by date, then order id.  First orders have no
    predecessor and are left out; same-day orders give 0.
    """
    withprev = with_previous(
        orders.filter(F.col("customer_id").isNotNull()).select("customer_id", "order_id", "order_date"),
        ["customer_id"],
        ["order_date", "order_id"],
        ["order_date"],
    )
    return withprev.filter(F.col("previous_order_date").isNotNull()).select(
        "customer_id",
        "order_id",
        "order_date",
        "previous_order_date",
        calendar_days("previous_order_date", "order_date").alias("days_between_orders"),
    )


def _gap_totals(orders: DataFrame) -> DataFrame:
    """Days and number of gaps between orders of every repeat buyer.

    A customer's gaps add up to the days from first to last order, so one aggregate gives them.
    """
    spans = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"), (F.count(F.lit(1)) - 1).alias("gap_count")
    )
    return spans.filter("gap_count > 0").select(
        "customer_id", calendar_days("_first", "_last").cast("bigint").alias("gap_days"), "gap_count"
    )


def customer_cadence(orders: DataFrame) -> DataFrame:
    """``customer_id, avg_days_between_orders`` (four decimals) for every repeat buyer."""
    return _gap_totals(orders).select(
        "customer_id",
        half_up_ratio(F.col("gap_days"), F.col("gap_count"), scale=4, multiplier=1).alias(
            "avg_days_between_orders"
        ),
    )


def cadence_segments(orders: DataFrame, frequent: int = 30, rare: int = 90) -> DataFrame:
    """Repeat buyers per cadence band: mean gap below ``frequent``, up to ``rare``, or longer.

    The comparisons are made on the exact mean (``gap_days`` against
    ``bound * gap_count``), not on a rounded value.
    """
    days, n = F.col("gap_days"), F.col("gap_count")
    band = first_match_band(
        [(days < n * frequent, "Frequent Buyers"), (days <= n * rare, "Moderate Buyers")],
        "Rare Buyers",
    )
    return (
        _gap_totals(orders)
        .groupBy(band.alias("purchase_frequency"))
        .agg(F.count(F.lit(1)).alias("number_of_customers"))
    )


def average_purchase_interval(orders: DataFrame) -> DataFrame:
    """The mean purchase interval two ways: mean of customers' mean gaps, and mean of all gaps."""
    totals = _gap_totals(orders)
    return totals.agg(
        F.avg(F.col("gap_days") / F.col("gap_count")).alias("mean_of_customer_means"),
        F.try_divide(F.sum("gap_days").cast("double"), F.sum("gap_count")).alias("mean_of_all_gaps"),
    )


def order_count_band(count: Column, bounds: tuple[int, int, int] = (1, 5, 10)) -> Column:
    """``1 order``, ``2 to 5 orders``, ``6 to 10 orders`` or ``>10 orders`` by default bounds."""
    one, low, high = bounds
    return first_match_band(
        [
            (count <= one, f"{one} order" if one == 1 else f"{one} orders"),
            (count <= low, f"{one + 1} to {low} orders"),
            (count <= high, f"{low + 1} to {high} orders"),
        ],
        f">{high} orders",
    )


def churn_by_order_count(
    orders: DataFrame,
    bounds: tuple[int, int, int] = (1, 5, 10),
    inactive_days: int = 90,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """Churn and retention rate per order-count band of the ordering customers."""
    orders = _until(orders, as_of)
    per_customer = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.max("order_date").alias("last_order_date"))
        .transform(lambda df: with_scalars(df, end_of_data(orders, as_of)))
    )
    churned = calendar_days("last_order_date", "end_date") > inactive_days
    counts = per_customer.groupBy(
        order_count_band(F.col("order_count"), bounds).alias("customer_order_segment")
    ).agg(F.count(F.lit(1)).alias("total_customers"), F.count_if(churned).alias("churn_customers"))
    return counts.select(
        "customer_order_segment",
        "total_customers",
        "churn_customers",
        *churn_rates(F.col("churn_customers"), F.col("total_customers")),
    )


def customer_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``customer_id, customer_revenue, last_order_date`` over order/item pairs.

    Items are summed per order before the join, so the join moves one row per
    order.  An order id listed twice contributes its items once per listing.
    Orders without items do not count, not even for the last order date.
    """
    paired = orders.filter(F.col("customer_id").isNotNull()).join(order_revenue(items), "order_id")
    return paired.groupBy("customer_id").agg(
        money_sum(F.col("order_revenue")).alias("customer_revenue"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_value_tiers(orders: DataFrame, items: DataFrame, tiles: int = 3) -> DataFrame:
    """Equal-count value tiers of ascending lifetime revenue: Low, Medium and High Value.

    Customers are ranked by revenue (missing revenue first) and customer id,
    then cut like ``ntile(3)``: sizes differ by at most one, larger tiers first.
    """
    tiered = with_ntile(
        customer_revenue(orders, items),
        [F.col("customer_revenue").asc_nulls_first(), F.col("customer_id").asc()],
        tiles,
        "_tier",
    )
    labels = F.element_at(F.array(*[F.lit(v) for v in VALUE_TIERS]), F.col("_tier"))
    return tiered.select(
        "customer_id", "customer_revenue", "last_order_date", labels.alias("customer_value_segment")
    )


def churn_by_value(
    orders: DataFrame, items: DataFrame, inactive_days: int = 90, as_of: _dt.datetime | None = None
) -> DataFrame:
    """Churn and retention rate within each customer value tier."""
    orders = _until(orders, as_of)
    tiers = with_scalars(customer_value_tiers(orders, items), end_of_data(orders, as_of))
    churned = calendar_days("last_order_date", "end_date") > inactive_days
    counts = tiers.groupBy("customer_value_segment").agg(
        F.count(F.lit(1)).alias("total_customers"), F.count_if(churned).alias("churn_customers")
    )
    return counts.select(
        "customer_value_segment",
        "total_customers",
        "churn_customers",
        *churn_rates(F.col("churn_customers"), F.col("total_customers")),
    )


def churn_by_country(
    customers: DataFrame, orders: DataFrame, inactive_days: int = 90, as_of: _dt.datetime | None = None
) -> DataFrame:
    """Churn and retention rate of the ordering customers per country on file.

    A customer listed under two countries counts in each; an ordering customer
    missing from the customer table counts under a null country, so the totals
    add up to every ordering customer.  Both sides are one row per customer
    (or customer and country) before the join.
    """
    status = customer_churn_status(orders, inactive_days, as_of)
    on_file = customers.filter(F.col("customer_id").isNotNull()).select("customer_id", "country").distinct()
    counts = (
        status.join(on_file, "customer_id", "left")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.count_if(F.col("churn_status") == CHURNED).alias("churn_customers"),
        )
    )
    return counts.select(
        "country",
        "total_customers",
        "churn_customers",
        *churn_rates(F.col("churn_customers"), F.col("total_customers")),
    )


def revenue_band(value: Column, bounds: tuple[int, int, int] = (100, 500, 1000)) -> Column:
    """First-match revenue band; a missing value falls through to ``Very High Revenue``."""
    low, mid, high = bounds
    return first_match_band(
        [
            (value < low, "Low Revenue"),
            (value <= mid, "Medium Revenue"),
            (value <= high, "High Revenue"),
        ],
        "Very High Revenue",
    )


def churned_customer_revenue(
    orders: DataFrame,
    items: DataFrame,
    bounds: tuple[int, int, int] = (100, 500, 1000),
    inactive_days: int = 90,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """Lifetime revenue and revenue band of each churned customer (activity = orders with items)."""
    orders = _until(orders, as_of)
    rev = with_scalars(customer_revenue(orders, items), end_of_data(orders, as_of))
    return rev.filter(calendar_days("last_order_date", "end_date") > inactive_days).select(
        "customer_id",
        "customer_revenue",
        revenue_band(F.col("customer_revenue"), bounds).alias("revenue_segment"),
    )


def churned_revenue_segments(churned_revenue: DataFrame) -> DataFrame:
    """Number of churned customers per revenue band."""
    return churned_revenue.groupBy("revenue_segment").agg(F.count(F.lit(1)).alias("number_of_customers"))


def product_churn(
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    min_customers: int = 20,
    inactive_days: int = 90,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """Churned and active buyers per product, for products with at least ``min_customers`` buyers.

    Buyer status comes from all of a customer's orders.  Product/customer pairs
    are made distinct by aggregation before the status join, so a customer with
    many orders of one product adds one row.
    """
    status = customer_churn_status(orders, inactive_days, as_of)
    pairs = (
        items.select("order_id", "product_id")
        .distinct()
        .join(_until(orders, as_of).filter(F.col("customer_id").isNotNull()), "order_id")
        .select("product_id", "customer_id")
        .distinct()
    )
    per_product = (
        pairs.join(status, "customer_id")
        .groupBy("product_id")
        .agg(
            F.count_if(F.col("churn_status") == CHURNED).alias("churned_customers"),
            F.count_if(F.col("churn_status") == ACTIVE).alias("active_customers"),
        )
        .filter(F.col("churned_customers") + F.col("active_customers") >= min_customers)
    )
    return per_product.join(products, "product_id").select(
        "product_id",
        "product_name",
        "churned_customers",
        "active_customers",
        half_up_ratio(
            F.col("churned_customers"),
            F.col("churned_customers") + F.col("active_customers"),
            scale=2,
        ).alias("churn_customer_percentage"),
    )


def early_warning_customers(
    orders: DataFrame, low: int = 60, high: int = 75, as_of: _dt.datetime | None = None
) -> DataFrame:
    """Customers idle between ``low`` and ``high`` calendar days (inclusive): about to churn."""
    orders = _until(orders, as_of)
    last = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
        .transform(lambda df: with_scalars(df, end_of_data(orders, as_of)))
    )
    idle = calendar_days("last_order_date", "end_date")
    return last.select("customer_id", "last_order_date", idle.alias("days_idle")).filter(
        F.col("days_idle").between(low, high)
    )


def second_purchase_targets(
    orders: DataFrame, inactive_days: int = 90, as_of: _dt.datetime | None = None
) -> DataFrame:
    """One-order customers who have not churned yet: the second-purchase campaign list."""
    orders = _until(orders, as_of)
    single = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("order_date").alias("first_order_date"))
        .filter(F.col("_n") == 1)
        .transform(lambda df: with_scalars(df, end_of_data(orders, as_of)))
    )
    idle = calendar_days("first_order_date", "end_date")
    return single.filter(idle <= inactive_days).select(
        "customer_id", "first_order_date", idle.alias("days_idle")
    )


def first_purchase_risk(
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    threshold: float = 35,
    min_customers: int = 20,
) -> DataFrame:
    """Customers whose first order holds products whose buyers churn a lot.

    A product is risky when its churned share of buyers is at least
    ``threshold`` percent.  The first order is the earliest, ties by order id,
    found with a ``min`` over (date, id) rather than a window per customer.
    """
    risky = (
        product_churn(products, orders, items, min_customers)
        .filter(F.col("churn_customer_percentage") >= threshold)
        .select("product_id")
        .distinct()
    )
    first = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct("order_date", "order_id")).alias("_first"))
        .select(
            "customer_id",
            F.col("_first.order_id").alias("first_order_id"),
            F.col("_first.order_date").alias("first_order_date"),
        )
    )
    risky_items = items.select("order_id", "product_id").join(risky, "product_id", "left_semi")
    return (
        first.join(risky_items, F.col("first_order_id") == F.col("order_id"))
        .groupBy("customer_id", "first_order_id", "first_order_date")
        .agg(F.count_distinct("product_id").alias("risky_products"))
    )


def churn_by_first_product(orders: DataFrame, items: DataFrame, min_customers: int = 20, inactive_days: int = 90) -> DataFrame:
    """Churn among the customers whose first order was opened by a product, for products with ``min_customers`` or more.

    The first order is the earliest, ties by order id, and its opening item the one with
    the lowest item id, ties by product id.  Both are smallest values of aggregates.
    Customers whose first order has no items are left out.
    """
    first = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct("order_date", "order_id"))["order_id"].alias("order_id"))
    )
    opening = (
        first.join(items.select("order_id", F.struct("order_item_id", "product_id").alias("_item")), "order_id")
        .groupBy("customer_id")
        .agg(F.min("_item")["product_id"].alias("product_id"))
    )
    return (
        opening.join(customer_churn_status(orders, inactive_days), "customer_id")
        .groupBy("product_id")
        .agg(F.count("*").alias("first_buyers"), F.count_if(F.col("churn_status") == CHURNED).alias("churned_customers"))
        .filter(F.col("first_buyers") >= min_customers)
        .withColumn("churn_rate", half_up_ratio(F.col("churned_customers"), F.col("first_buyers"), scale=2))
    )


def rank_rows(df: DataFrame, order: list[Column], n: int | None = None) -> DataFrame:
    """Prefix ``position`` 1..n in ``order``; used for leaderboards of a few rows.

    ``n`` applies a top-k limit first (``TakeOrderedAndProject``), so the window
    that numbers the rows sees at most ``n`` rows.
    """
    top = df.orderBy(*order)
    if n is not None:
        top = top.limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def top_churn_products(product_churn_rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products whose buyers churned most, with their position."""
    return rank_rows(
        product_churn_rows,
        [
            F.col("churn_customer_percentage").desc_nulls_last(),
            F.col("product_id").asc_nulls_first(),
            F.col("product_name").asc_nulls_first(),
        ],
        n,
    )


def churn_segment_ranking(segments: DataFrame) -> DataFrame:
    """Order-count segments ranked by churn rate, highest first."""
    return rank_rows(
        segments,
        [F.col("churn_rate").desc_nulls_last(), F.col("customer_order_segment").asc()],
    )


# --- Reference SQL (DuckDB) over the tables buyers, catalog, store_orders and store_order_items.
# Rates use exact integer arithmetic: round_half_up(100 * a / b, 5) = (2*a*10^7 + b) // (2*b) / 10^5.

CUSTOMER_STATUS_CTE = """
end_of_data AS (SELECT max(order_date) AS end_date FROM store_orders),
customer_status AS (
    SELECT o.customer_id, max(o.order_date) AS last_order_date,
           CASE WHEN date_diff('day', CAST(max(o.order_date) AS DATE),
                               CAST((SELECT end_date FROM end_of_data) AS DATE)) > 90
                THEN 'Churned' ELSE 'Active' END AS churn_status
    FROM store_orders o
    WHERE o.customer_id IS NOT NULL
    GROUP BY o.customer_id
)"""

CUSTOMER_CHURN_STATUS_SQL = f"""
WITH {CUSTOMER_STATUS_CTE}
SELECT customer_id, last_order_date, churn_status FROM customer_status
"""

CHURN_RATE_SQL = f"""
WITH {CUSTOMER_STATUS_CTE},
counts AS (
    SELECT (SELECT count(*) FROM buyers)::HUGEINT AS n,
           (SELECT count(*) FROM customer_status WHERE churn_status = 'Churned')::HUGEINT AS k
)
SELECT n::BIGINT AS total_customers, k::BIGINT AS churn_customers,
       CASE WHEN n = 0 THEN NULL ELSE ((2 * k * 10000000 + n) // (2 * n))::DOUBLE / 100000 END AS churn_rate,
       CASE WHEN n = 0 THEN NULL ELSE ((2 * (n - k) * 10000000 + n) // (2 * n))::DOUBLE / 100000 END
           AS retention_rate
FROM counts
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT count(*)::BIGINT AS customers_with_0_orders
FROM buyers b
WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.customer_id = b.customer_id)
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH per_customer AS (
    SELECT b.customer_id, count(*) AS n
    FROM buyers b JOIN store_orders o ON o.customer_id = b.customer_id
    GROUP BY b.customer_id
),
counts AS (
    SELECT count(*) FILTER (WHERE n = 1)::HUGEINT AS one,
           count(*) FILTER (WHERE n > 1)::HUGEINT AS many
    FROM per_customer
)
SELECT one::BIGINT AS customers_with_1_order, many::BIGINT AS customers_with_multiple_orders,
       CASE WHEN one + many = 0 THEN NULL
            ELSE ((2 * many * 10000000 + one + many) // (2 * (one + many)))::DOUBLE / 100000 END
           AS retention_percentage
FROM counts
"""

PURCHASE_INTERVALS_CTE = """
intervals AS (
    SELECT customer_id, order_id, order_date,
           lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS previous_order_date
    FROM store_orders
    WHERE customer_id IS NOT NULL
),
gaps AS (
    SELECT customer_id, order_id, order_date, previous_order_date,
           date_diff('day', CAST(previous_order_date AS DATE), CAST(order_date AS DATE))::INTEGER
               AS days_between_orders
    FROM intervals
    WHERE previous_order_date IS NOT NULL
),
gap_totals AS (
    SELECT customer_id, sum(days_between_orders)::HUGEINT AS s, count(*)::HUGEINT AS n
    FROM gaps GROUP BY customer_id
)"""

PURCHASE_INTERVALS_SQL = f"""
WITH {PURCHASE_INTERVALS_CTE}
SELECT customer_id, order_id, order_date, previous_order_date, days_between_orders FROM gaps
"""

CUSTOMER_CADENCE_SQL = f"""
WITH {PURCHASE_INTERVALS_CTE}
SELECT customer_id, ((2 * s * 10000 + n) // (2 * n))::DOUBLE / 10000 AS avg_days_between_orders
FROM gap_totals
"""

CADENCE_SEGMENTS_SQL = f"""
WITH {PURCHASE_INTERVALS_CTE}
SELECT CASE WHEN s < 30 * n THEN 'Frequent Buyers'
            WHEN s <= 90 * n THEN 'Moderate Buyers'
            ELSE 'Rare Buyers' END AS purchase_frequency,
       count(*)::BIGINT AS number_of_customers
FROM gap_totals
GROUP BY 1
"""

AVERAGE_PURCHASE_INTERVAL_SQL = f"""
WITH {PURCHASE_INTERVALS_CTE}
SELECT avg(s::DOUBLE / n) AS mean_of_customer_means,
       sum(s)::DOUBLE / sum(n) AS mean_of_all_gaps
FROM gap_totals
"""

CHURN_BY_ORDER_COUNT_SQL = """
WITH end_of_data AS (SELECT max(order_date) AS end_date FROM store_orders),
per_customer AS (
    SELECT customer_id, count(*) AS n,
           date_diff('day', CAST(max(order_date) AS DATE),
                     CAST((SELECT end_date FROM end_of_data) AS DATE)) > 90 AS churned
    FROM store_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
),
bands AS (
    SELECT CASE WHEN n = 1 THEN '1 order' WHEN n <= 5 THEN '2 to 5 orders'
                WHEN n <= 10 THEN '6 to 10 orders' ELSE '>10 orders' END AS customer_order_segment,
           count(*)::HUGEINT AS t, count(*) FILTER (WHERE churned)::HUGEINT AS k
    FROM per_customer GROUP BY 1
)
SELECT customer_order_segment, t::BIGINT AS total_customers, k::BIGINT AS churn_customers,
       ((2 * k * 10000000 + t) // (2 * t))::DOUBLE / 100000 AS churn_rate,
       ((2 * (t - k) * 10000000 + t) // (2 * t))::DOUBLE / 100000 AS retention_rate
FROM bands
"""

CHURN_BY_COUNTRY_SQL = f"""
WITH {CUSTOMER_STATUS_CTE},
on_file AS (SELECT DISTINCT customer_id, country FROM buyers WHERE customer_id IS NOT NULL),
counts AS (
    SELECT f.country, count(*)::HUGEINT AS t, count(*) FILTER (WHERE s.churn_status = 'Churned')::HUGEINT AS k
    FROM customer_status s LEFT JOIN on_file f ON f.customer_id = s.customer_id
    GROUP BY f.country
)
SELECT country, t::BIGINT AS total_customers, k::BIGINT AS churn_customers,
       ((2 * k * 10000000 + t) // (2 * t))::DOUBLE / 100000 AS churn_rate,
       ((2 * (t - k) * 10000000 + t) // (2 * t))::DOUBLE / 100000 AS retention_rate
FROM counts
"""

CUSTOMER_REVENUE_CTE = """
order_revenue AS (
    SELECT order_id, sum(price * quantity) AS order_revenue FROM store_order_items GROUP BY order_id
),
customer_revenue AS (
    SELECT o.customer_id, CAST(sum(r.order_revenue) AS DECIMAL(38,3)) AS customer_revenue,
           max(o.order_date) AS last_order_date
    FROM store_orders o JOIN order_revenue r ON r.order_id = o.order_id
    WHERE o.customer_id IS NOT NULL
    GROUP BY o.customer_id
)"""

CUSTOMER_VALUE_TIERS_SQL = f"""
WITH {CUSTOMER_REVENUE_CTE}
SELECT customer_id, customer_revenue, last_order_date,
       CASE ntile(3) OVER (ORDER BY customer_revenue ASC NULLS FIRST, customer_id)
            WHEN 1 THEN 'Low Value' WHEN 2 THEN 'Medium Value' ELSE 'High Value' END
           AS customer_value_segment
FROM customer_revenue
"""

CHURN_BY_VALUE_SQL = f"""
WITH {CUSTOMER_REVENUE_CTE},
end_of_data AS (SELECT max(order_date) AS end_date FROM store_orders),
tiers AS (
    SELECT CASE ntile(3) OVER (ORDER BY customer_revenue ASC NULLS FIRST, customer_id)
                WHEN 1 THEN 'Low Value' WHEN 2 THEN 'Medium Value' ELSE 'High Value' END AS segment,
           date_diff('day', CAST(last_order_date AS DATE),
                     CAST((SELECT end_date FROM end_of_data) AS DATE)) > 90 AS churned
    FROM customer_revenue
),
bands AS (
    SELECT segment, count(*)::HUGEINT AS t, count(*) FILTER (WHERE churned)::HUGEINT AS k
    FROM tiers GROUP BY segment
)
SELECT segment AS customer_value_segment, t::BIGINT AS total_customers, k::BIGINT AS churn_customers,
       ((2 * k * 10000000 + t) // (2 * t))::DOUBLE / 100000 AS churn_rate,
       ((2 * (t - k) * 10000000 + t) // (2 * t))::DOUBLE / 100000 AS retention_rate
FROM bands
"""

CHURNED_CUSTOMER_REVENUE_CTE = f"""
{CUSTOMER_REVENUE_CTE},
end_of_data AS (SELECT max(order_date) AS end_date FROM store_orders),
churned_revenue AS (
    SELECT customer_id, customer_revenue,
           CASE WHEN customer_revenue < 100 THEN 'Low Revenue'
                WHEN customer_revenue <= 500 THEN 'Medium Revenue'
                WHEN customer_revenue <= 1000 THEN 'High Revenue'
                ELSE 'Very High Revenue' END AS revenue_segment
    FROM customer_revenue
    WHERE date_diff('day', CAST(last_order_date AS DATE), CAST((SELECT end_date FROM end_of_data) AS DATE)) > 90
)"""

CHURNED_CUSTOMER_REVENUE_SQL = f"""
WITH {CHURNED_CUSTOMER_REVENUE_CTE}
SELECT customer_id, customer_revenue, revenue_segment FROM churned_revenue
"""

CHURNED_REVENUE_SEGMENTS_SQL = f"""
WITH {CHURNED_CUSTOMER_REVENUE_CTE}
SELECT revenue_segment, count(*)::BIGINT AS number_of_customers FROM churned_revenue GROUP BY revenue_segment
"""

PRODUCT_CHURN_CTE = f"""
{CUSTOMER_STATUS_CTE},
pairs AS (
    SELECT DISTINCT i.product_id, o.customer_id
    FROM store_order_items i JOIN store_orders o ON o.order_id = i.order_id
    WHERE o.customer_id IS NOT NULL
),
per_product AS (
    SELECT p.product_id,
           count(*) FILTER (WHERE s.churn_status = 'Churned')::HUGEINT AS churned,
           count(*) FILTER (WHERE s.churn_status = 'Active')::HUGEINT AS active
    FROM pairs p JOIN customer_status s ON s.customer_id = p.customer_id
    GROUP BY p.product_id
),
product_churn AS (
    SELECT c.product_id, c.product_name, pp.churned::BIGINT AS churned_customers,
           pp.active::BIGINT AS active_customers,
           ((2 * pp.churned * 10000 + pp.churned + pp.active) // (2 * (pp.churned + pp.active)))::DOUBLE / 100
               AS churn_customer_percentage
    FROM per_product pp JOIN catalog c ON c.product_id = pp.product_id
    WHERE pp.churned + pp.active >= 20
)"""

PRODUCT_CHURN_SQL = f"""
WITH {PRODUCT_CHURN_CTE}
SELECT * FROM product_churn
"""

TOP_CHURN_PRODUCTS_SQL = f"""
WITH {PRODUCT_CHURN_CTE}
SELECT row_number() OVER (ORDER BY churn_customer_percentage DESC NULLS LAST, product_id ASC NULLS FIRST,
                                   product_name ASC NULLS FIRST)::INTEGER AS position, *
FROM product_churn
ORDER BY position
LIMIT 10
"""

CHURN_SEGMENT_RANKING_SQL = f"""
WITH segments AS ({CHURN_BY_ORDER_COUNT_SQL})
SELECT row_number() OVER (ORDER BY churn_rate DESC NULLS LAST, customer_order_segment)::INTEGER AS position, *
FROM segments
"""

EARLY_WARNING_CUSTOMERS_SQL = f"""
WITH {CUSTOMER_STATUS_CTE}
SELECT customer_id, last_order_date, days_idle FROM (
    SELECT customer_id, last_order_date,
           date_diff('day', CAST(last_order_date AS DATE), CAST((SELECT end_date FROM end_of_data) AS DATE))::INTEGER
               AS days_idle
    FROM customer_status
) WHERE days_idle BETWEEN 60 AND 75
"""

SECOND_PURCHASE_TARGETS_SQL = """
WITH end_of_data AS (SELECT max(order_date) AS end_date FROM store_orders),
single AS (
    SELECT customer_id, max(order_date) AS first_order_date
    FROM store_orders WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) = 1
)
SELECT customer_id, first_order_date,
       date_diff('day', CAST(first_order_date AS DATE), CAST((SELECT end_date FROM end_of_data) AS DATE))::INTEGER
           AS days_idle
FROM single
WHERE date_diff('day', CAST(first_order_date AS DATE), CAST((SELECT end_date FROM end_of_data) AS DATE)) <= 90
"""

FIRST_PURCHASE_RISK_SQL = f"""
WITH {PRODUCT_CHURN_CTE},
risky AS (SELECT DISTINCT product_id FROM product_churn WHERE churn_customer_percentage >= 35),
ranked AS (
    SELECT customer_id, order_id, order_date,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn
    FROM store_orders WHERE customer_id IS NOT NULL
)
SELECT f.customer_id, f.order_id AS first_order_id, f.order_date AS first_order_date,
       count(DISTINCT i.product_id)::BIGINT AS risky_products
FROM ranked f
JOIN store_order_items i ON i.order_id = f.order_id
JOIN risky r ON r.product_id = i.product_id
WHERE f.rn = 1
GROUP BY f.customer_id, f.order_id, f.order_date
"""

CHURN_BY_FIRST_PRODUCT_SQL = f"""
WITH {CUSTOMER_STATUS_CTE},
firsts AS (
    SELECT customer_id, order_id FROM store_orders WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1
),
opening AS (
    SELECT f.customer_id, i.product_id FROM firsts f JOIN store_order_items i ON i.order_id = f.order_id
    QUALIFY row_number() OVER (PARTITION BY f.customer_id ORDER BY i.order_item_id, i.product_id) = 1
)
SELECT o.product_id, count(*) AS first_buyers, count(*) FILTER (s.churn_status = 'Churned') AS churned_customers,
       ((2 * count(*) FILTER (s.churn_status = 'Churned')::HUGEINT * 10000 + count(*)) // (2 * count(*)::HUGEINT))::DOUBLE / 100 AS churn_rate
FROM opening o JOIN customer_status s ON s.customer_id = o.customer_id GROUP BY o.product_id HAVING count(*) >= 20
"""
