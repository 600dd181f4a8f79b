"""Sales exploration over the store tables: counts, revenue, months, products, orders, countries.

Revenue is always ``price * quantity`` in exact decimal arithmetic, summed to
``decimal(38,3)``.  Item lines are reduced to one row per order (or product)
by partial aggregation before they meet another table, so joins move reduced
rows and a large order or customer never inflates a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcycle.functions import first_match_band, half_up_ratio, money_sum, revenue, with_scalars
from retailcycle.operators.churn import order_count_band, order_revenue, orders_per_listed_customer, rank_rows


def table_counts(customers: DataFrame, orders: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """One row with the row counts of the four store tables (repeated rows count)."""
    count = F.count(F.lit(1))
    return (
        customers.agg(count.alias("total_customers"))
        .transform(lambda df: with_scalars(df, orders.agg(count.alias("total_orders"))))
        .transform(lambda df: with_scalars(df, products.agg(count.alias("total_products"))))
        .transform(lambda df: with_scalars(df, items.agg(count.alias("total_order_items"))))
    )


def total_revenue(items: DataFrame) -> DataFrame:
    """Revenue of all order items rounded half away from zero to two decimals."""
    return items.agg(F.round(money_sum(revenue()), 2).cast("decimal(38,2)").alias("total_revenue"))


def monthly_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct orders and revenue per calendar month (``MM-yyyy``), in date order.

    Each order row pairs with its order's items; an order id listed twice is
    counted in the month of each listing.
    """
    paired = orders.join(order_revenue(items), "order_id")
    month = F.date_trunc("month", F.col("order_date"))
    per_month = paired.groupBy(month.alias("_month")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        money_sum(F.col("order_revenue")).alias("total_revenue"),
    )
    return per_month.orderBy("_month").select(
        F.date_format("_month", "MM-yyyy").alias("order_month"), "total_orders", "total_revenue"
    )


def order_count_distribution(customers: DataFrame, orders: DataFrame, bounds: tuple[int, int, int] = (1, 5, 10)) -> DataFrame:
    """One row counting listed customers with 1, 2-5, 6-10 and more than 10 orders."""
    one, low, high = bounds
    n = F.col("order_count")
    return orders_per_listed_customer(customers, orders).agg(
        F.count_if(n == one).alias("customers_with_1_order"),
        F.count_if((n > one) & (n <= low)).alias(f"customers_with_{one + 1}_to_{low}_orders"),
        F.count_if((n > low) & (n <= high)).alias(f"customers_with_{low + 1}_to_{high}_orders"),
        F.count_if(n > high).alias(f"customers_with_more_than_{high}_orders"),
    )


def customer_order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: ``total_orders``, ``total_customer_revenue`` and ``avg_order_value``.

    An order is one (order id, customer) group of order/item pairs; its value is
    the sum over those pairs.  The average skips orders whose value is null.
    """
    per_order = (
        orders.filter(F.col("customer_id").isNotNull())
        .join(order_revenue(items), "order_id")
        .groupBy("order_id", "customer_id")
        .agg(money_sum(F.col("order_revenue")).alias("order_value"))
    )
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum(F.col("order_value")).alias("total_customer_revenue"),
        F.try_divide(F.sum("order_value").cast("double"), F.count("order_value")).alias("avg_order_value"),
    )


def _top_customer_order() -> list[Column]:
    return [F.col("total_customer_revenue").desc_nulls_last(), F.col("customer_id").asc()]


def top_customers(orders: DataFrame, items: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` customers with the highest historical revenue."""
    return customer_order_values(orders, items).orderBy(*_top_customer_order()).limit(n)


def top_customers_leaderboard(orders: DataFrame, items: DataFrame, n: int = 5) -> DataFrame:
    """Leaderboard of the ``n`` customers with the highest revenue, with ``position``."""
    return rank_rows(customer_order_values(orders, items), _top_customer_order(), n)


def product_sales(products: DataFrame, items: DataFrame) -> DataFrame:
    """Units and revenue per product, paired with every catalog row of its id."""
    per_product = items.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity_sold"),
        money_sum(revenue()).alias("total_revenue_generated"),
    )
    return per_product.join(products, "product_id").select(
        "product_id", "product_name", "quantity_sold", "total_revenue_generated"
    )


def lowest_revenue_products(products: DataFrame, items: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` products with the lowest revenue (missing revenue first)."""
    return (
        product_sales(products, items)
        .orderBy(
            F.col("total_revenue_generated").asc_nulls_first(),
            F.col("product_id").asc_nulls_first(),
            F.col("product_name").asc_nulls_first(),
        )
        .limit(n)
    )


def top_products_by_quantity(products: DataFrame, items: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` products with the most units sold."""
    return (
        product_sales(products, items)
        .orderBy(
            F.col("quantity_sold").desc_nulls_last(),
            F.col("product_id").asc_nulls_first(),
            F.col("product_name").asc_nulls_first(),
        )
        .limit(n)
    )


def top_products_by_revenue(products: DataFrame, items: DataFrame, n: int = 5) -> DataFrame:
    """Leaderboard of the ``n`` products with the highest revenue, with ``position``."""
    return rank_rows(
        product_sales(products, items),
        [
            F.col("total_revenue_generated").desc_nulls_last(),
            F.col("product_id").asc_nulls_first(),
            F.col("product_name").asc_nulls_first(),
        ],
        n,
    )


def top_products_by_units(products: DataFrame, items: DataFrame, n: int = 5) -> DataFrame:
    """Leaderboard of the ``n`` products with the most units sold, with ``position``."""
    return rank_rows(
        product_sales(products, items),
        [
            F.col("quantity_sold").desc_nulls_last(),
            F.col("product_id").asc_nulls_first(),
            F.col("product_name").asc_nulls_first(),
        ],
        n,
    )


def order_values(items: DataFrame) -> DataFrame:
    """``order_id, order_value``: revenue of every order id found in the items."""
    return order_revenue(items).withColumnRenamed("order_revenue", "order_value")


def order_value_stats(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Lowest, mean and highest value of orders that exist and have items."""
    per_order = (
        orders.select("order_id")
        .join(order_revenue(items), "order_id")
        .groupBy("order_id")
        .agg(money_sum(F.col("order_revenue")).alias("v"))
    )
    return per_order.agg(
        F.min("v").alias("lowest_order_value"),
        F.try_divide(F.sum("v").cast("double"), F.count("v")).alias("average_order_value"),
        F.max("v").alias("highest_order_value"),
    )


def order_value_segments(items: DataFrame, low: int = 50, high: int = 150) -> DataFrame:
    """Orders per value band: below ``low``, ``low`` to ``high``, above (missing values go high)."""
    v = F.col("order_value")
    band = first_match_band([(v < low, "Low Value"), (v <= high, "Medium Value")], "High Value")
    return order_values(items).groupBy(band.alias("order_value_segment")).agg(
        F.count(F.lit(1)).alias("number_of_orders")
    )


def units_per_order(items: DataFrame) -> DataFrame:
    """``order_id, units``: sum of quantity per order id (negative lines subtract)."""
    return items.groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("units"))


def average_basket_size(items: DataFrame) -> DataFrame:
    """Mean units per order, half away from zero to four decimals."""
    totals = units_per_order(items).agg(F.sum("units").alias("_units"), F.count(F.lit(1)).alias("_orders"))
    return totals.select(
        half_up_ratio(F.col("_units"), F.col("_orders"), scale=4, multiplier=1).alias("avg_items_per_order")
    )


def basket_size_distribution(items: DataFrame, small: int = 5, medium: int = 15) -> DataFrame:
    """One row: orders with 1 to ``small`` units, up to ``medium``, and more; totals below 1 count nowhere."""
    u = F.col("units")
    return units_per_order(items).agg(
        F.count_if(u.between(1, small)).alias("small_orders"),
        F.count_if((u > small) & (u <= medium)).alias("medium_orders"),
        F.count_if(u > medium).alias("large_orders"),
    )


def large_orders(items: DataFrame, threshold: int = 50, n: int = 5) -> DataFrame:
    """The ``n`` orders with most units among those above ``threshold`` units."""
    return (
        units_per_order(items)
        .filter(F.col("units") > threshold)
        .orderBy(F.col("units").desc(), F.col("order_id").asc())
        .limit(n)
        .select("order_id", F.col("units").alias("items_in_order"))
    )


def country_revenue(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Buyers, revenue, orders and revenue share per country on file, largest first.

    Orders are first reduced to (country, customer, order) triples with their
    revenue, so the two distinct counts run over already-deduplicated rows.  They
    are dealt by country and order after the join, which leaves Spark free to split the
    join partition of a customer with very many orders.
    """
    triples = (
        orders.join(order_revenue(items), "order_id")
        .join(customers.select("customer_id", "country"), "customer_id")
        .repartition("country", "order_id")
        .groupBy("country", "customer_id", "order_id")
        .agg(money_sum(F.col("order_revenue")).alias("_revenue"))
    )
    per_country = triples.groupBy("country").agg(
        F.count_distinct("customer_id").alias("number_of_customers"),
        money_sum(F.col("_revenue")).alias("country_revenue"),
        F.count_distinct("order_id").alias("country_orders"),
    )
    overall = per_country.agg(money_sum(F.col("country_revenue")).alias("_overall"))
    return (
        with_scalars(per_country, overall)
        .select(
            "country",
            "number_of_customers",
            "country_revenue",
            "country_orders",
            half_up_ratio(F.col("country_revenue"), F.col("_overall"), unit_scale=3).alias("revenue_percentage"),
        )
        .orderBy(F.col("country_revenue").desc_nulls_last(), F.col("country").asc_nulls_last())
    )


__all__ = [
    "average_basket_size",
    "basket_size_distribution",
    "country_revenue",
    "customer_order_values",
    "large_orders",
    "lowest_revenue_products",
    "monthly_sales",
    "order_count_band",
    "order_count_distribution",
    "order_value_segments",
    "order_value_stats",
    "order_values",
    "product_sales",
    "table_counts",
    "top_customers",
    "top_customers_leaderboard",
    "top_products_by_quantity",
    "top_products_by_revenue",
    "total_revenue",
    "units_per_order",
]


# --- Reference SQL (DuckDB) over buyers, catalog, store_orders and store_order_items.

ORDER_REVENUE_CTE = """
order_revenue AS (
    SELECT order_id, sum(price * quantity) AS order_revenue FROM store_order_items GROUP BY order_id
)"""

TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM buyers)::BIGINT AS total_customers,
       (SELECT count(*) FROM store_orders)::BIGINT AS total_orders,
       (SELECT count(*) FROM catalog)::BIGINT AS total_products,
       (SELECT count(*) FROM store_order_items)::BIGINT AS total_order_items
"""

TOTAL_REVENUE_SQL = """
SELECT CAST(round(sum(price * quantity), 2) AS DECIMAL(38,2)) AS total_revenue FROM store_order_items
"""

MONTHLY_SALES_SQL = f"""
WITH {ORDER_REVENUE_CTE}
SELECT strftime(date_trunc('month', o.order_date), '%m-%Y') AS order_month,
       count(DISTINCT o.order_id)::BIGINT AS total_orders,
       CAST(sum(r.order_revenue) AS DECIMAL(38,3)) AS total_revenue
FROM store_orders o JOIN order_revenue r ON r.order_id = o.order_id
GROUP BY date_trunc('month', o.order_date)
ORDER BY date_trunc('month', o.order_date)
"""

ORDER_COUNTS_CTE = """
order_counts AS (
    SELECT b.customer_id, count(*) AS n
    FROM buyers b JOIN store_orders o ON o.customer_id = b.customer_id
    GROUP BY b.customer_id
)"""

ORDER_COUNT_DISTRIBUTION_SQL = f"""
WITH {ORDER_COUNTS_CTE}
SELECT count(*) FILTER (WHERE n = 1)::BIGINT AS customers_with_1_order,
       count(*) FILTER (WHERE n BETWEEN 2 AND 5)::BIGINT AS customers_with_2_to_5_orders,
       count(*) FILTER (WHERE n BETWEEN 6 AND 10)::BIGINT AS customers_with_6_to_10_orders,
       count(*) FILTER (WHERE n > 10)::BIGINT AS customers_with_more_than_10_orders
FROM order_counts
"""

CUSTOMER_ORDER_VALUES_CTE = f"""
{ORDER_REVENUE_CTE},
per_order AS (
    SELECT o.order_id, o.customer_id, CAST(sum(r.order_revenue) AS DECIMAL(38,3)) AS v
    FROM store_orders o JOIN order_revenue r ON r.order_id = o.order_id
    WHERE o.customer_id IS NOT NULL
    GROUP BY o.order_id, o.customer_id
),
per_customer AS (
    SELECT customer_id, count(*)::BIGINT AS total_orders,
           CAST(sum(v) AS DECIMAL(38,3)) AS total_customer_revenue,
           CASE WHEN count(v) = 0 THEN NULL ELSE sum(v)::DOUBLE / count(v) END AS avg_order_value
    FROM per_order GROUP BY customer_id
)"""

TOP_CUSTOMERS_SQL = f"""
WITH {CUSTOMER_ORDER_VALUES_CTE}
SELECT * FROM per_customer ORDER BY total_customer_revenue DESC NULLS LAST, customer_id LIMIT 25
"""

TOP_CUSTOMERS_LEADERBOARD_SQL = f"""
WITH {CUSTOMER_ORDER_VALUES_CTE}
SELECT row_number() OVER (ORDER BY total_customer_revenue DESC NULLS LAST, customer_id)::INTEGER AS position, *
FROM per_customer ORDER BY position LIMIT 5
"""

PRODUCT_SALES_CTE = """
product_sales AS (
    SELECT s.product_id, c.product_name, s.quantity_sold, s.total_revenue_generated
    FROM (SELECT product_id, sum(quantity)::BIGINT AS quantity_sold,
                 CAST(sum(price * quantity) AS DECIMAL(38,3)) AS total_revenue_generated
          FROM store_order_items GROUP BY product_id) s
    JOIN catalog c ON c.product_id = s.product_id
)"""

LOWEST_REVENUE_PRODUCTS_SQL = f"""
WITH {PRODUCT_SALES_CTE}
SELECT * FROM product_sales
ORDER BY total_revenue_generated ASC NULLS FIRST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST
LIMIT 25
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
WITH {PRODUCT_SALES_CTE}
SELECT * FROM product_sales
ORDER BY quantity_sold DESC NULLS LAST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST
LIMIT 25
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {PRODUCT_SALES_CTE}
SELECT row_number() OVER (ORDER BY total_revenue_generated DESC NULLS LAST, product_id ASC NULLS FIRST,
                                   product_name ASC NULLS FIRST)::INTEGER AS position, *
FROM product_sales ORDER BY position LIMIT 5
"""

TOP_PRODUCTS_BY_UNITS_SQL = f"""
WITH {PRODUCT_SALES_CTE}
SELECT row_number() OVER (ORDER BY quantity_sold DESC NULLS LAST, product_id ASC NULLS FIRST,
                                   product_name ASC NULLS FIRST)::INTEGER AS position, *
FROM product_sales ORDER BY position LIMIT 5
"""

ORDER_VALUES_SQL = """
SELECT order_id, CAST(sum(price * quantity) AS DECIMAL(38,3)) AS order_value FROM store_order_items GROUP BY order_id
"""

ORDER_VALUE_STATS_SQL = f"""
WITH {ORDER_REVENUE_CTE},
per_order AS (
    SELECT o.order_id, CAST(sum(r.order_revenue) AS DECIMAL(38,3)) AS v
    FROM store_orders o JOIN order_revenue r ON r.order_id = o.order_id
    GROUP BY o.order_id
)
SELECT min(v) AS lowest_order_value,
       CASE WHEN count(v) = 0 THEN NULL ELSE sum(v)::DOUBLE / count(v) END AS average_order_value,
       max(v) AS highest_order_value
FROM per_order
"""

ORDER_VALUE_SEGMENTS_SQL = f"""
WITH v AS ({ORDER_VALUES_SQL})
SELECT CASE WHEN order_value < 50 THEN 'Low Value' WHEN order_value <= 150 THEN 'Medium Value'
            ELSE 'High Value' END AS order_value_segment,
       count(*)::BIGINT AS number_of_orders
FROM v GROUP BY 1
"""

UNITS_CTE = """
units AS (SELECT order_id, sum(quantity)::HUGEINT AS u FROM store_order_items GROUP BY order_id)"""

AVERAGE_BASKET_SIZE_SQL = f"""
WITH {UNITS_CTE},
t AS (SELECT sum(u) AS s, count(*)::HUGEINT AS n FROM units)
SELECT CASE WHEN n = 0 THEN NULL
            ELSE sign(s) * ((2 * abs(s) * 10000 + n) // (2 * n))::DOUBLE / 10000 END AS avg_items_per_order
FROM t
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {UNITS_CTE}
SELECT count(*) FILTER (WHERE u BETWEEN 1 AND 5)::BIGINT AS small_orders,
       count(*) FILTER (WHERE u BETWEEN 6 AND 15)::BIGINT AS medium_orders,
       count(*) FILTER (WHERE u > 15)::BIGINT AS large_orders
FROM units
"""

LARGE_ORDERS_SQL = f"""
WITH {UNITS_CTE}
SELECT order_id, u::BIGINT AS items_in_order FROM units WHERE u > 50 ORDER BY u DESC, order_id LIMIT 5
"""

COUNTRY_REVENUE_SQL = f"""
WITH {ORDER_REVENUE_CTE},
per_country AS (
    SELECT b.country, count(DISTINCT b.customer_id)::BIGINT AS number_of_customers,
           CAST(sum(r.order_revenue) AS DECIMAL(38,3)) AS country_revenue,
           count(DISTINCT o.order_id)::BIGINT AS country_orders
    FROM buyers b
    JOIN store_orders o ON o.customer_id = b.customer_id
    JOIN order_revenue r ON r.order_id = o.order_id
    GROUP BY b.country
),
scaled AS (
    SELECT *, (country_revenue * 1000)::HUGEINT AS a, (sum(country_revenue) OVER () * 1000)::HUGEINT AS b
    FROM per_country
)
SELECT country, number_of_customers, country_revenue, country_orders,
       CASE WHEN b IS NULL OR b = 0 THEN NULL
            ELSE sign(a) * sign(b) * ((2 * abs(a) * 10000000 + abs(b)) // (2 * abs(b)))::DOUBLE / 100000 END
           AS revenue_percentage
FROM scaled
ORDER BY country_revenue DESC NULLS LAST, country NULLS LAST
"""
