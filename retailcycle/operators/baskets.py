"""Products that are bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailcycle.functions import with_scalars


def products_bought_together(items: DataFrame, min_percent: int = 1) -> DataFrame:
    """Ordered pairs of products that at least ``min_percent`` per cent of all orders hold together.

    An order holds a product when it has an item of it; repeated items change nothing.
    Products in fewer orders than that cannot be in such a pair and are dropped first.  What
    is left of one order is at most as many products as orders hold on average times
    ``100 / min_percent``, so an order with very many products does not explode.
    """
    held = items.select("order_id", "product_id").dropna().distinct()
    orders = items.agg(F.count_distinct("order_id").alias("_orders"))
    enough = lambda n: F.col(n) * 100 >= F.col("_orders") * min_percent
    frequent = with_scalars(held.groupBy("product_id").agg(F.count("*").alias("_held")), orders).filter(enough("_held"))
    baskets = held.join(frequent.select("product_id"), "product_id").groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("_basket"))
    firsts = baskets.select(F.posexplode("_basket").alias("_at", "_a"), "_basket")
    pairs = firsts.select("_a", F.explode(F.slice("_basket", F.col("_at") + 2, F.size("_basket"))).alias("_b"))
    together = with_scalars(pairs.groupBy("_a", "_b").agg(F.count("*").alias("orders_together")), orders).filter(enough("orders_together"))
    both = together.select(F.explode(F.array(
        F.struct(F.col("_a").alias("product_id"), F.col("_b").alias("also_bought")),
        F.struct(F.col("_b").alias("product_id"), F.col("_a").alias("also_bought")),
    )).alias("_pair"), "orders_together", "_orders").select("_pair.*", "orders_together", "_orders")
    sizes = frequent.select("product_id", "_held")
    return both.join(sizes, "product_id").join(sizes.toDF("also_bought", "_other"), "also_bought").select(
        "product_id",
        "also_bought",
        "orders_together",
        (F.col("orders_together") * 100 / F.col("_held")).alias("confidence"),
        (F.col("orders_together") * F.col("_orders") / (F.col("_held").cast("double") * F.col("_other"))).alias("lift"),
    )


def recommend_products(orders: DataFrame, items: DataFrame, together: DataFrame, n: int = 5) -> DataFrame:
    """For each customer, the ``n`` products it has not bought that go best with one it has.

    ``together`` holds pairs of products as :func:`products_bought_together` finds them.  It
    names only products that many orders hold, so a customer has no more bought products
    and candidates than that, however much it orders.
    """
    known = together.select("product_id").distinct()
    bought = (
        items.select("order_id", "product_id")
        .join(known, "product_id")
        .distinct()
        .join(orders.filter("customer_id is not null").select("customer_id", "order_id").distinct(), "order_id")
        .select("customer_id", "product_id")
        .distinct()
    )
    reasons = bought.join(together, "product_id").groupBy("customer_id", F.col("also_bought").alias("candidate")).agg(
        F.min(F.struct((-F.col("confidence")).alias("rank"), "product_id", "confidence")).alias("reason")
    )
    candidates = reasons.join(bought.toDF("customer_id", "candidate"), ["customer_id", "candidate"], "left_anti")
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("reason.rank", "candidate"))
    return candidates.withColumn("position", place).filter(F.col("position") <= n).select(
        "customer_id", "position", F.col("candidate").alias("product_id"), F.col("reason.product_id").alias("because_of"), "reason.confidence"
    )


# --- Reference SQL (DuckDB) over store_orders and store_order_items.

BOUGHT_TOGETHER_CTE = """
held AS (SELECT DISTINCT order_id, product_id FROM store_order_items),
sizes AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
together AS (
    SELECT a.product_id, b.product_id AS also_bought, count(*) AS orders_together,
           (SELECT count(DISTINCT order_id) FROM store_order_items) AS orders
    FROM held a JOIN held b ON b.order_id = a.order_id AND b.product_id <> a.product_id
    GROUP BY ALL HAVING count(*) * 100 >= orders
),
bought_together AS (
    SELECT t.product_id, t.also_bought, t.orders_together, t.orders_together * 100 / s.n AS confidence,
           t.orders_together::DOUBLE * t.orders / (s.n * o.n) AS lift
    FROM together t JOIN sizes s ON s.product_id = t.product_id JOIN sizes o ON o.product_id = t.also_bought
)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"WITH {BOUGHT_TOGETHER_CTE}\nSELECT * FROM bought_together"

RECOMMEND_PRODUCTS_SQL = f"""
WITH {BOUGHT_TOGETHER_CTE},
bought AS (
    SELECT DISTINCT o.customer_id, i.product_id FROM store_orders o JOIN store_order_items i ON i.order_id = o.order_id WHERE o.customer_id IS NOT NULL
),
reasons AS (
    SELECT b.customer_id, t.also_bought, t.confidence, t.product_id AS because_of
    FROM bought b JOIN bought_together t ON t.product_id = b.product_id
    WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.customer_id = b.customer_id AND x.product_id = t.also_bought)
    QUALIFY row_number() OVER (PARTITION BY b.customer_id, t.also_bought ORDER BY t.confidence DESC, t.product_id) = 1
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, also_bought)::INTEGER AS position,
       also_bought AS product_id, because_of, confidence
FROM reasons QUALIFY position <= 5
"""
