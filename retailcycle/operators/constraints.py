"""Making the store tables keep their keys by setting aside the rows that break one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcycle.functions.text import CASE_AND_ACCENT_INSENSITIVE
from retailcycle.operators.quality import duplicate_keys
from retailcycle.operators.ranking import with_rank_in_group

#: Primary key of each store table.
PRIMARY_KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "order_items": "order_item_id"}


def with_missing_parent(child: DataFrame, key: str, parent: DataFrame, reason: str) -> DataFrame:
    """``child`` with ``reason`` where its ``key`` has no row in ``parent``; a reason that a row has already stays."""
    parents = parent.select(F.col(key).alias("_parent")).dropna().distinct()
    joined = child.join(parents, F.col(key) == F.col("_parent"), "left")
    missing = F.when(F.col(key).isNotNull() & F.col("_parent").isNull(), reason)
    return joined.withColumn("reason", F.coalesce("reason", missing)).drop("_parent")


def with_repeated_keys(table: DataFrame, key: str, preferred: Sequence[Column]) -> DataFrame:
    """``table`` with the reason ``repeated_key`` for all rows of a key but the first in the order ``preferred``.

    Rows that have a reason already do not count.  Only rows of repeated keys are ordered.
    """
    sound = table.filter("reason is null")
    repeated = duplicate_keys(sound, [key]).select(key)
    numbered = with_rank_in_group(sound.join(repeated, key, "left_semi"), [key], preferred, "_place")
    judged = numbered.withColumn("reason", F.when(F.col("_place") > 1, "repeated_key")).drop("_place")
    return table.filter("reason is not null").unionByName(sound.join(repeated, key, "left_anti")).unionByName(judged)


def smallest_text(column: str) -> list[Column]:
    """The order in which the store tables choose among texts: without case and accents, then by code point, null last."""
    return [F.collate(F.col(column), CASE_AND_ACCENT_INSENSITIVE).asc_nulls_last(), F.col(column).asc_nulls_last()]


def judge_rows(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """The four store tables with the ``reason`` why a row breaks a key, or null.

    Orders need a listed customer, items a kept order and a listed product.  Of the rows
    left with one primary key, one stays: the customer or product whose text comes first,
    or the earliest order.
    """
    fresh = lambda table: table.withColumn("reason", F.lit(None).cast("string"))
    placed = with_missing_parent(fresh(orders), "customer_id", customers, "missing_customer")
    sold = with_missing_parent(fresh(items), "order_id", placed.filter("reason is null"), "missing_order")
    sold = with_missing_parent(sold, "product_id", products, "missing_product")
    return {
        "customers": with_repeated_keys(fresh(customers), "customer_id", smallest_text("country")),
        "products": with_repeated_keys(fresh(products), "product_id", smallest_text("product_name")),
        "orders": with_repeated_keys(placed, "order_id", [F.col("order_date").asc(), F.col("customer_id").asc_nulls_first()]),
        "order_items": with_repeated_keys(sold, "order_item_id", [F.col("order_id").asc(), F.col("product_id").asc()]),
    }


# --- Reference SQL (DuckDB) over the four store tables.

ENFORCE_CONSTRAINTS_SQL = """
WITH orders AS (
    SELECT *, customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM buyers) AS orphan FROM store_orders
),
items AS (
    SELECT *, CASE WHEN order_id NOT IN (SELECT order_id FROM orders WHERE NOT orphan) THEN 'missing_order'
                   WHEN product_id NOT IN (SELECT product_id FROM catalog) THEN 'missing_product' END AS reason
    FROM store_order_items
)
SELECT 'customers' AS table_name, customer_id::VARCHAR AS row_key, 'repeated_key' AS reason, count(*) - 1 AS row_count
FROM buyers GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, 'repeated_key', count(*) - 1 FROM catalog GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'orders', order_id, 'missing_customer', count(*) FROM orders WHERE orphan GROUP BY order_id
UNION ALL SELECT 'orders', order_id, 'repeated_key', count(*) - 1 FROM orders WHERE NOT orphan GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'order_items', order_item_id::VARCHAR, reason, count(*) FROM items WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'order_items', order_item_id::VARCHAR, 'repeated_key', count(*) - 1 FROM items WHERE reason IS NULL GROUP BY order_item_id HAVING count(*) > 1
"""
