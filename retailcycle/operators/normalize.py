"""Splitting cleaned invoice lines into the store tables: customers, products, orders, order items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcycle.functions import collated_min
from retailcycle.operators.prefilter import key_hash, with_possible_match
from retailcycle.operators.quality import LABELLED_LINES_CTE
from retailcycle.operators.ranking import with_row_number


def build_customers(clean: DataFrame) -> DataFrame:
    """One row per customer; its country is the smallest ignoring case and accents, ties by code point."""
    return clean.groupBy("customer_id").agg(collated_min("country").alias("country"))


def build_products(clean: DataFrame) -> DataFrame:
    """One row per stock code; its name is the smallest description by the same rule (null if none)."""
    return clean.groupBy(F.col("stock_code").alias("product_id")).agg(
        collated_min("description").alias("product_name")
    )


def build_orders(clean: DataFrame) -> DataFrame:
    """One row per (invoice, customer), dated by its earliest line.

    An invoice with two customers yields two rows with one ``order_id``; the key
    check reports it rather than hiding it.
    """
    return clean.groupBy(F.col("invoice").alias("order_id"), "customer_id").agg(
        F.min("invoice_date").alias("order_date")
    )


def rounds_to_zero(price: str, price_scale: int = 2) -> Column:
    """Whether a price is lost when it is rounded to ``price_scale`` decimals."""
    return F.round(F.col(price), price_scale) == 0


def number_items(clean: DataFrame, price_scale: int = 2) -> DataFrame:
    """One item per cleaned line, numbered by ``row_id``, price rounded half away from zero."""
    return _as_items(with_row_number(clean, [F.col("row_id").asc()], "order_item_id"), price_scale)


def _as_items(numbered: DataFrame, price_scale: int) -> DataFrame:
    return numbered.select(
        "order_item_id",
        F.col("invoice").alias("order_id"),
        F.col("stock_code").alias("product_id"),
        "quantity",
        F.round(F.col("price"), price_scale).cast("decimal(10,3)").alias("price"),
    )


def build_order_items(clean: DataFrame, price_scale: int = 2) -> DataFrame:
    """One row per cleaned line, numbered by ``row_id``, price rounded to ``price_scale`` decimals.

    Rounding is half away from zero; prices that round to zero are then
    restored by :func:`repair_prices`.  The numbered lines are written once and serve
    both, so ``clean`` is worked out a single time.
    """
    numbered = with_row_number(clean.select("row_id", "invoice", "stock_code", "quantity", "price"), [F.col("row_id").asc()], "order_item_id")
    return repair_prices(_as_items(numbered, price_scale), numbered)


def repair_prices(items: DataFrame, clean: DataFrame) -> DataFrame:
    """Replace an item price of exactly zero by the lowest non-null line price of its invoice and stock code.

    So 0.001, rounded to 0.00, comes back while 1.234 stays 1.230.  Only the
    few items priced zero and the lines that may share their keys take part in the
    repair join; the rest pass through.
    """
    needs = items.filter(F.col("price") == 0)
    keys = needs.select(F.col("order_id").alias("_inv"), F.col("product_id").alias("_code")).distinct()
    same_key = F.col("invoice").eqNullSafe(F.col("_inv")) & F.col("stock_code").eqNullSafe(F.col("_code"))
    hashes = needs.select(key_hash(["order_id", "product_id"]).alias("hash"))
    possible = with_possible_match(clean, ["invoice", "stock_code"], hashes, "_possible").filter("_possible")
    lowest = (
        possible.join(keys, same_key, "left_semi")
        .groupBy("invoice", "stock_code")
        .agg(F.min("price").alias("_lowest"))
    )
    repaired = needs.join(
        lowest,
        F.col("order_id").eqNullSafe(F.col("invoice")) & F.col("product_id").eqNullSafe(F.col("stock_code")),
        "left",
    ).select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        F.coalesce(F.col("_lowest"), F.col("price")).cast("decimal(10,3)").alias("price"),
    )
    keep = items.filter(F.col("price").isNull() | (F.col("price") != 0))
    return keep.unionByName(repaired)


# --- Reference SQL (DuckDB) over invoice_lines.

BUILD_ORDERS_SQL = f"""
WITH {LABELLED_LINES_CTE}
SELECT invoice AS order_id, customer_id, min(invoice_date) AS order_date FROM clean GROUP BY invoice, customer_id
"""

BUILD_ORDER_ITEMS_SQL = f"""
WITH {LABELLED_LINES_CTE},
items AS (
    SELECT row_number() OVER (ORDER BY row_id)::BIGINT AS order_item_id, invoice, stock_code, quantity,
           CAST(round(price, 2) AS DECIMAL(10,3)) AS rounded
    FROM clean
),
lowest AS (SELECT invoice, stock_code, min(price) AS p FROM clean GROUP BY invoice, stock_code)
SELECT i.order_item_id, i.invoice AS order_id, i.stock_code AS product_id, i.quantity,
       CAST(CASE WHEN i.rounded = 0 THEN coalesce(l.p, i.rounded) ELSE i.rounded END AS DECIMAL(10,3)) AS price
FROM items i
LEFT JOIN lowest l ON l.invoice IS NOT DISTINCT FROM i.invoice AND l.stock_code IS NOT DISTINCT FROM i.stock_code
"""

NORMALIZE_STORE_TABLES_SQL = f"""
WITH {LABELLED_LINES_CTE}
SELECT 'customers' AS table_name, count(DISTINCT customer_id)::BIGINT AS row_count FROM clean
UNION ALL SELECT 'products', count(*)::BIGINT FROM (SELECT DISTINCT stock_code FROM clean)
UNION ALL SELECT 'orders', count(*)::BIGINT FROM (SELECT DISTINCT invoice, customer_id FROM clean)
UNION ALL SELECT 'order_items', count(*)::BIGINT FROM clean
"""
