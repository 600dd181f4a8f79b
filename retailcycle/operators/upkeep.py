"""Bringing the store tables up to date with newly loaded lines, without building them again."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcycle.operators.normalize import build_customers, build_orders, build_products, number_items, repair_prices, rounds_to_zero
from retailcycle.operators.prefilter import key_hash, with_possible_match
from retailcycle.operators.quality import LINE_KEY

#: Key columns of each store table.
TABLE_KEYS = {
    "customers": ("customer_id",),
    "products": ("product_id",),
    "orders": ("order_id", "customer_id"),
    "order_items": ("order_item_id",),
}


def _matching(keys: Sequence[str], other: str = "_key_") -> Column:
    return reduce(Column.__and__, (F.col(key).eqNullSafe(F.col(other + key)) for key in keys))


def _keyed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(*(F.col(key).alias(f"_key_{key}") for key in keys)).distinct()


def rows_of_keys(table: DataFrame, keys: Sequence[str], of: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``table`` whose key is in ``of`` (or, with ``left_anti``, is not); nulls are equal."""
    return table.join(_keyed(of, keys), _matching(keys), how)


def unseen_lines(clean: DataFrame, seen: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """Newly cleaned lines that do not repeat an earlier cleaned line."""
    return rows_of_keys(clean, keys, seen, "left_anti")


def differing(new: DataFrame, old: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` that are not in ``old``, with ``added``: whether even their key is new."""
    before = old.select(*(F.col(name).alias(f"_key_{name}") for name in old.columns), F.lit(False).alias("_found"))
    same = _matching([name for name in new.columns if name not in keys] or keys)
    joined = new.join(before, _matching(keys), "left").withColumn("added", F.col("_found").isNull())
    return joined.filter(F.col("added") | ~same).select(*new.columns, "added")


def _merged(table: DataFrame, lines: DataFrame, build: Callable[[DataFrame], DataFrame], names: Mapping[str, str], keys: Sequence[str]) -> DataFrame:
    """Changes of a table whose rows ``build`` makes by smallest values: its old rows count as lines of their own."""
    touched = rows_of_keys(table, keys, build(lines))
    old_lines = touched.select(*(F.col(name).alias(line_name) for name, line_name in names.items()))
    return differing(build(lines.select(*names.values()).unionByName(old_lines)), touched, keys)


def changed_items(items: DataFrame, lines: DataFrame) -> DataFrame:
    """New items for ``lines``, and old ones whose restored price was undercut by a line of the same invoice and product.

    A price that rounds to zero was restored as the lowest of its invoice and product, so
    the old items hold all that is needed to restore prices again.
    """
    last = items.agg(F.coalesce(F.max("order_item_id"), F.lit(0)).alias("last"))
    added = number_items(lines).withColumn("order_item_id", F.col("order_item_id") + last.scalar())
    item_key = lines.select(F.col("invoice").alias("order_id"), F.col("stock_code").alias("product_id"))
    restored = rows_of_keys(items.filter(rounds_to_zero("price")), ("order_id", "product_id"), item_key)
    prices = lines.select("invoice", "stock_code", "price").unionByName(
        restored.select(F.col("order_id").alias("invoice"), F.col("product_id").alias("stock_code"), "price")
    )
    again = repair_prices(restored.withColumn("price", F.lit(0).cast("decimal(10,3)")), prices)
    changed = differing(again, restored, ("order_item_id",))
    return repair_prices(added, prices).withColumn("added", F.lit(True)).unionByName(changed)


def table_changes(tables: Mapping[str, DataFrame], lines: DataFrame) -> dict[str, DataFrame]:
    """For each store table, the rows that newly cleaned ``lines`` add or change, with ``added``."""
    merge = lambda name, build, names: _merged(tables[name], lines, build, names, TABLE_KEYS[name])
    return {
        "customers": merge("customers", build_customers, {"customer_id": "customer_id", "country": "country"}),
        "products": merge("products", build_products, {"product_id": "stock_code", "product_name": "description"}),
        "orders": merge("orders", build_orders, {"order_id": "invoice", "customer_id": "customer_id", "order_date": "invoice_date"}),
        "order_items": changed_items(tables["order_items"], lines),
    }


def with_changes(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``table`` with its changed rows replaced and the new ones added.

    Only rows that may have changed are joined; the others pass through.
    """
    changed = changes.filter("not added")
    judged = with_possible_match(table, keys, changed.select(key_hash(keys).alias("hash")), "_possible")
    kept = rows_of_keys(judged.filter("_possible"), keys, changed, "left_anti").unionByName(judged.filter("not _possible"))
    return kept.drop("_possible").unionByName(changes.drop("added"))
