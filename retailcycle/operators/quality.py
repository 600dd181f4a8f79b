"""Data quality: duplicate detection, the four cleaning rules, their audit, and key checks.

Cleaning rules, applied in order to staged lines, each line labelled by the
first rule that removes it:

1. ``guest``: no customer id;
2. ``duplicate``: not the lowest ``row_id`` among non-guest lines that agree on
   invoice, stock code, quantity and price (nulls equal);
3. ``cancelled``: the invoice starts with ``C`` or ``c`` (a null invoice stays);
4. ``bad_price``: price zero or negative (a null price stays).

Lines matching none are ``kept``.  The first line of each duplicate group is
found with a ``min(row_id)`` aggregate, which partial aggregation keeps cheap
even when one group holds a large share of the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcycle.functions import half_up_ratio, starts_with_cancel_prefix
from retailcycle.operators.prefilter import repeated_hashes, with_possible_match
from retailcycle.operators.ranking import with_rank_in_group
from retailcycle.operators.staging import STAGED_LINES_CTE, standardize_codes

LINE_KEY = ("invoice", "stock_code", "quantity", "price")
CLEANING_STEPS = ("guest", "duplicate", "cancelled", "bad_price", "kept")


def null_key_rows(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Rows whose ``key`` is missing."""
    return df.filter(F.col(key).isNull())


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with ``row_count`` (nulls compare equal)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)


def duplicate_rows(staged: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """Every line after the first (by ``row_id``) of its key group, with its number ``rn`` in the group.

    Only lines of groups that repeat are numbered; the numbering is distributed,
    so one huge group is split across tasks.
    """
    repeated = duplicate_keys(staged, keys).select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    in_repeated = staged.join(repeated, cond, "left_semi")
    numbered = with_rank_in_group(in_repeated, keys, [F.col("row_id").asc()], "rn")
    return numbered.filter(F.col("rn") > 1).select(*staged.columns, "rn")


def first_of_key(lines: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """``row_id`` of the first line of every key group (nulls equal)."""
    return lines.groupBy(*keys).agg(F.min("row_id").alias("row_id")).select("row_id")


def drop_guest_rows(lines: DataFrame) -> DataFrame:
    """Rule 1 on its own: lines that carry a customer id."""
    return lines.filter(F.col("customer_id").isNotNull())


def drop_duplicate_rows(lines: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """Rule 2 on its own: the first line (lowest ``row_id``) of every key group.

    Applied after :func:`drop_guest_rows` it keeps the same lines as the
    ``duplicate`` label of :func:`label_cleaning_steps`.
    """
    return lines.join(first_of_key(lines, keys), "row_id", "left_semi")


def drop_cancellations(lines: DataFrame, prefix: str = "C") -> DataFrame:
    """Rule 3 on its own: lines whose invoice does not start with ``prefix`` in either case."""
    return lines.filter(~starts_with_cancel_prefix(F.col("invoice"), prefix))


def drop_nonpositive_prices(lines: DataFrame) -> DataFrame:
    """Rule 4 on its own: lines whose price is positive or missing."""
    return lines.filter(~F.coalesce(F.col("price") <= 0, F.lit(False)))


def cleaning_step(
    customer: Column, is_first: Column, invoice: Column, price: Column, prefix: str = "C"
) -> Column:
    """Label of the first cleaning rule that removes a line, or ``kept``."""
    return (
        F.when(customer.isNull(), "guest")
        .when(~is_first, "duplicate")
        .when(starts_with_cancel_prefix(invoice, prefix), "cancelled")
        .when(F.coalesce(price <= 0, F.lit(False)), "bad_price")
        .otherwise("kept")
    )


def label_cleaning_steps(staged: DataFrame, keys: Sequence[str] = LINE_KEY, prefix: str = "C") -> DataFrame:
    """Staged lines with ``step``: the cleaning rule that removes each line, or ``kept``.

    Only lines whose key may repeat are shuffled to find the first of each key; the others
    are the first of theirs.
    """
    buying = F.col("customer_id").isNotNull()
    repeated = repeated_hashes(staged.filter(buying), keys)
    judged = with_possible_match(staged, keys, repeated, "_repeats").withColumn("_repeats", F.col("_repeats") & buying)
    alone = judged.filter(~F.col("_repeats")).withColumn("_first", F.lit(True))
    repeats = judged.filter("_repeats")
    firsts = first_of_key(repeats, keys).withColumn("_first", F.lit(True))
    found = alone.unionByName(repeats.join(firsts, "row_id", "left"))
    step = cleaning_step(
        F.col("customer_id"), F.coalesce(F.col("_first"), F.lit(False)), F.col("invoice"), F.col("price"), prefix
    )
    return found.select(*staged.columns, step.alias("step"))


def clean_lines(labelled: DataFrame) -> DataFrame:
    """The kept lines of a labelled table, unchanged."""
    return labelled.filter(F.col("step") == "kept").drop("step")


def clean_unnumbered_lines(raw: DataFrame, order: Sequence[str], keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """The lines that cleaning keeps of raw ones, without row ids: for results that need no numbering.

    The first line of a key is the smallest by ``order``, which names all raw columns, so
    one aggregate finds it and no global sort is needed.
    """
    buying = drop_guest_rows(standardize_codes(raw.withColumn("_line", F.struct(*order))))
    firsts = buying.groupBy(*keys).agg(F.min("_line").alias("_line")).select("_line.*")
    return drop_nonpositive_prices(drop_cancellations(standardize_codes(firsts)))


def cleaning_audit(lines: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """Lines per cleaning step; all five steps appear, with 0 where nothing was removed.

    Lines of one key share invoice and price, so the rule that removes the first of them
    follows from the key and counting lines per key is enough.
    """
    per_key = lines.groupBy(F.col("customer_id").isNull().alias("_guest"), *keys).agg(F.count(F.lit(1)).alias("_lines"))
    customer = F.when(~F.col("_guest"), 1)
    first = cleaning_step(customer, F.lit(True), F.col("invoice"), F.col("price"))
    counted = per_key.select(F.explode(F.array(
        F.struct(first.alias("step"), F.when(F.col("_guest"), F.col("_lines")).otherwise(1).alias("n")),
        F.struct(F.lit("duplicate").alias("step"), F.when(F.col("_guest"), 0).otherwise(F.col("_lines") - 1).alias("n")),
    )).alias("_c"))
    return _all_steps(counted.groupBy("_c.step").agg(F.sum("_c.n").alias("_n")))


def audit_of_labelled(labelled: DataFrame) -> DataFrame:
    """The audit of :func:`cleaning_audit` for lines that have their ``step``."""
    return _all_steps(labelled.groupBy("step").agg(F.count("*").alias("_n")))


def _all_steps(counts: DataFrame) -> DataFrame:
    steps = counts.sparkSession.createDataFrame([(s,) for s in CLEANING_STEPS], "step string")
    return steps.join(counts, "step", "left").select(
        "step", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("row_count")
    )


def multi_country_customers(lines: DataFrame) -> DataFrame:
    """Customers whose lines name at least two distinct countries (exact text)."""
    pairs = (
        lines.filter(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
        .select("customer_id", "country")
        .distinct()
    )
    return (
        pairs.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("country_count"))
        .filter(F.col("country_count") > 1)
    )


def cancellations_by_product(lines: DataFrame, prefix: str = "C") -> DataFrame:
    """Per stock code with at least one cancelled line: its lines, cancelled lines,
    units on cancelled lines (as a positive number) and the cancelled share of its
    lines in percent, half away from zero to two decimals.

    Codes are compared upper-cased, as staging standardises them.  One pass of
    partial aggregation per code; no row numbering is needed.
    """
    cancelled = starts_with_cancel_prefix(F.col("invoice"), prefix)
    per_code = (
        lines.groupBy(F.upper("stock_code").alias("stock_code"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(cancelled).alias("cancelled_lines"),
            F.sum(F.when(cancelled, F.abs(F.col("quantity").cast("bigint")))).alias("cancelled_units"),
        )
        .filter(F.col("cancelled_lines") > 0)
    )
    return per_code.select(
        "stock_code",
        "line_count",
        "cancelled_lines",
        F.col("cancelled_units").cast("bigint").alias("cancelled_units"),
        half_up_ratio(F.col("cancelled_lines"), F.col("line_count"), scale=2).alias("cancelled_share"),
    )


def late_loaded_lines(lines: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per source workbook: lines, lines loaded more than ``late_hours`` after the sale, longest delay in days."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("loaded_at"))
    day_us = 86_400_000_000
    whole_days = F.call_function("div", delay_us - F.pmod(delay_us, F.lit(day_us)), F.lit(day_us))
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(delay_us > F.lit(late_hours * 3_600_000_000)).alias("late_count"),
        F.max(whole_days).cast("bigint").alias("max_delay_days"),
    )


def _pk_violations(df: DataFrame, key: str, name: str) -> DataFrame:
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.col(key).isNull() | (F.col("_n") > 1)
    return counted.agg(F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("constraint_name"), "violations"
    )


def _fk_violations(child: DataFrame, key: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    parents = parent.select(F.col(parent_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    # Rows are counted per key first, so that only keys are shuffled.
    keys = child.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    orphans = keys.join(parents, key, "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("constraint_name"), "violations"
    )


def check_constraints(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rows violating the four primary keys and three foreign keys of the store tables.

    A primary key is violated by every row whose key is null or shared with
    another row; a foreign key by every row whose non-null value has no parent.
    """
    return (
        _pk_violations(customers, "customer_id", "customers_pk")
        .unionByName(_pk_violations(products, "product_id", "products_pk"))
        .unionByName(_pk_violations(orders, "order_id", "orders_pk"))
        .unionByName(_pk_violations(items, "order_item_id", "order_items_pk"))
        .unionByName(_fk_violations(orders, "customer_id", customers, "customer_id", "orders_customer_fk"))
        .unionByName(_fk_violations(items, "order_id", orders, "order_id", "order_items_order_fk"))
        .unionByName(_fk_violations(items, "product_id", products, "product_id", "order_items_product_fk"))
    )


def duplicate_order_keys(orders: DataFrame) -> DataFrame:
    """Order ids held by more than one order row."""
    return duplicate_keys(orders, ["order_id"])


# --- Reference SQL (DuckDB) over invoice_lines and the store tables.

LABELLED_LINES_CTE = f"""
{STAGED_LINES_CTE},
firsts AS (
    SELECT row_id, min(row_id) OVER (PARTITION BY invoice, stock_code, quantity, price) AS first_id
    FROM staged WHERE customer_id IS NOT NULL
),
labelled AS (
    SELECT s.*,
           CASE WHEN s.customer_id IS NULL THEN 'guest'
                WHEN f.first_id <> s.row_id THEN 'duplicate'
                WHEN upper(substr(s.invoice, 1, 1)) = 'C' THEN 'cancelled'
                WHEN s.price <= 0 THEN 'bad_price'
                ELSE 'kept' END AS step
    FROM staged s LEFT JOIN firsts f ON f.row_id = s.row_id
),
clean AS (SELECT * EXCLUDE (step) FROM labelled WHERE step = 'kept')"""

CLEAN_INVOICE_LINES_SQL = f"WITH {LABELLED_LINES_CTE}\nSELECT * FROM clean"

CLEANING_AUDIT_SQL = f"""
WITH {LABELLED_LINES_CTE},
steps AS (SELECT * FROM (VALUES ('guest'), ('duplicate'), ('cancelled'), ('bad_price'), ('kept')) t(step))
SELECT steps.step, count(labelled.row_id)::BIGINT AS row_count
FROM steps LEFT JOIN labelled ON labelled.step = steps.step
GROUP BY steps.step
"""

CANCELLATIONS_BY_PRODUCT_SQL = """
WITH per_code AS (
    SELECT upper(stock_code) AS stock_code, count(*)::HUGEINT AS t,
           count(*) FILTER (WHERE upper(substr(invoice, 1, 1)) = 'C')::HUGEINT AS k,
           sum(abs(quantity)) FILTER (WHERE upper(substr(invoice, 1, 1)) = 'C')::BIGINT AS cancelled_units
    FROM invoice_lines GROUP BY upper(stock_code)
)
SELECT stock_code, t::BIGINT AS line_count, k::BIGINT AS cancelled_lines, cancelled_units,
       ((2 * k * 10000 + t) // (2 * t))::DOUBLE / 100 AS cancelled_share
FROM per_code WHERE k > 0
"""

DUPLICATE_LINES_SQL = f"""
WITH {STAGED_LINES_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY invoice, stock_code, quantity, price ORDER BY row_id)::INTEGER AS rn
    FROM staged
)
SELECT * FROM numbered WHERE rn > 1
"""

DUPLICATE_LINE_KEYS_SQL = f"""
WITH {STAGED_LINES_CTE}
SELECT invoice, stock_code, quantity, price, count(*)::BIGINT AS row_count
FROM staged GROUP BY invoice, stock_code, quantity, price HAVING count(*) > 1
"""

MULTI_COUNTRY_CUSTOMERS_SQL = """
SELECT customer_id, count(DISTINCT country)::BIGINT AS country_count
FROM invoice_lines WHERE customer_id IS NOT NULL AND country IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT country) > 1
"""

LATE_LOADED_LINES_SQL = """
SELECT source_file, count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE loaded_at - invoice_date > INTERVAL 48 HOUR)::BIGINT AS late_count,
       max(floor(date_diff('microsecond', invoice_date, loaded_at) / 86400000000.0))::BIGINT AS max_delay_days
FROM invoice_lines GROUP BY source_file
"""

DUPLICATE_ORDER_KEYS_SQL = """
SELECT order_id, count(*)::BIGINT AS row_count FROM store_orders GROUP BY order_id HAVING count(*) > 1
"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'customers_pk' AS constraint_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)::BIGINT AS violations
FROM (SELECT customer_id AS k, count(*) AS n FROM buyers GROUP BY 1)
UNION ALL
SELECT 'products_pk', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)::BIGINT
FROM (SELECT product_id AS k, count(*) AS n FROM catalog GROUP BY 1)
UNION ALL
SELECT 'orders_pk', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)::BIGINT
FROM (SELECT order_id AS k, count(*) AS n FROM store_orders GROUP BY 1)
UNION ALL
SELECT 'order_items_pk', coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)::BIGINT
FROM (SELECT order_item_id AS k, count(*) AS n FROM store_order_items GROUP BY 1)
UNION ALL
SELECT 'orders_customer_fk', count(*)::BIGINT FROM store_orders o
WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = o.customer_id)
UNION ALL
SELECT 'order_items_order_fk', count(*)::BIGINT FROM store_order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'order_items_product_fk', count(*)::BIGINT FROM store_order_items i
WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.product_id = i.product_id)
"""
