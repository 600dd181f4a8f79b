"""Pairing cancelled lines with the sales that they reverse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcycle.functions import calendar_days
from retailcycle.operators.prefilter import key_hash, with_possible_match
from retailcycle.operators.quality import LABELLED_LINES_CTE
from retailcycle.operators.ranking import with_last_in_group
from retailcycle.sources.warehouse import written

#: Binary digits of a quantity.
DIGITS = 31


def _odd_classes(at_digit) -> Column:
    """``digit`` and ``number`` of the classes of quantities that start at an odd multiple of a power of two."""
    every = F.transform(F.sequence(F.lit(0), F.lit(DIGITS - 1)), lambda digit: F.struct(digit.alias("digit"), at_digit(digit).alias("number")))
    return F.explode(F.filter(every, lambda found: found["number"] % 2 == 1)).alias("class")


def classes_of_quantity(units: Column) -> Column:
    """Classes that hold a quantity: one for every binary digit 1 that it has."""
    return _odd_classes(lambda digit: F.call_function("shiftright", units, digit))


def classes_from_quantity(units: Column) -> Column:
    """Classes that together hold each quantity of ``units`` or more once."""
    return _odd_classes(lambda digit: F.call_function("shiftright", units - 1, digit) + 1)


def match_cancellations(labelled: DataFrame) -> DataFrame:
    """Every cancelled line with the latest sale before it that is large enough.

    ``labelled`` holds staged lines with their cleaning ``step``.  A sale fits when it has
    the customer and the stock code of the cancelled line, is not later and has at least as
    many units; among sales of one time the highest ``row_id`` wins.  Lines without such a
    sale get nulls.

    Sales and cancellations meet in classes of quantities, where only their order in time
    counts: a running last value finds the sale, whatever the number of lines of one
    customer and product, and no line is compared with all others.
    """
    key = ("customer_id", "stock_code")
    columns = ("row_id", "invoice", *key, "quantity", "invoice_date")
    cancelled = written(labelled.filter("step = 'cancelled' and quantity < 0").select(*columns), "cancelled")
    sales = labelled.filter("step = 'kept' and quantity > 0").select(*columns)
    possible = with_possible_match(sales, key, cancelled.select(key_hash(key).alias("hash")), "_possible").filter("_possible")
    bought = possible.drop("_possible").join(cancelled.select(*key).distinct(), [*key], "left_semi")
    units = F.abs(F.col("quantity").cast("long"))
    sale = F.struct("invoice_date", "row_id", "invoice").alias("sale")
    rows = bought.select(*key, classes_of_quantity(units), "invoice_date", F.lit(0).alias("kind"), "row_id", sale).unionByName(
        cancelled.select(*key, classes_from_quantity(units), "invoice_date", F.lit(1).alias("kind"), "row_id", F.lit(None).alias("sale"))
    )
    classed = rows.select(*key, "class.digit", "class.number", "invoice_date", "kind", "row_id", "sale")
    found = with_last_in_group(classed, [*key, "digit", "number"], ["invoice_date", "kind", "row_id"], "sale", "latest")
    best = found.filter("kind = 1").groupBy("row_id").agg(F.max("latest").alias("latest"))
    return cancelled.join(best, "row_id", "left").select(
        "row_id", "invoice", "customer_id", "stock_code", "quantity",
        F.col("latest.row_id").alias("sale_row_id"),
        F.col("latest.invoice").alias("sale_invoice"),
        calendar_days("latest.invoice_date", "invoice_date").alias("days_to_cancel"),
    )


# --- Reference SQL (DuckDB) over invoice_lines.

MATCH_CANCELLATIONS_SQL = f"""
WITH {LABELLED_LINES_CTE},
cancelled AS (SELECT * FROM labelled WHERE step = 'cancelled' AND quantity < 0),
matches AS (
    SELECT c.row_id, s.row_id AS sale_row_id, s.invoice AS sale_invoice,
           date_diff('day', CAST(s.invoice_date AS DATE), CAST(c.invoice_date AS DATE))::INTEGER AS days_to_cancel,
           row_number() OVER (PARTITION BY c.row_id ORDER BY s.invoice_date DESC, s.row_id DESC) AS place
    FROM cancelled c JOIN clean s
      ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.quantity > 0
     AND s.invoice_date <= c.invoice_date AND s.quantity >= -c.quantity
)
SELECT c.row_id, c.invoice, c.customer_id, c.stock_code, c.quantity, m.sale_row_id, m.sale_invoice, m.days_to_cancel
FROM cancelled c LEFT JOIN matches m ON m.row_id = c.row_id AND m.place = 1
"""
