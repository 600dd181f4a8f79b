"""Staging of raw invoice lines: standardised codes, load-order row ids, profiling and sampling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailcycle.operators.ranking import with_row_number
from retailcycle.sources.tables import STAGED_COLUMNS

#: Columns that give raw lines their load order.
LOAD_ORDER = ("loaded_at", "source_file", "source_row")

#: The remaining raw columns, used only to order rows tied on the load order.
TIE_BREAK = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country")


def standardize_codes(lines: DataFrame) -> DataFrame:
    """Upper-case invoice numbers and stock codes so that keys compare as plain strings."""
    return lines.withColumns({"invoice": F.upper("invoice"), "stock_code": F.upper("stock_code")})


def stage_invoice_lines(raw: DataFrame, order: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """Staged lines: standardised codes and ``row_id`` 1..N in load order.

    Rows tied on the load order are ordered by their raw values, so the
    numbering is the same on every run even when a source delivers two
    different lines under one position; exact copies stay interchangeable.
    The numbering is distributed (see
    :func:`retailcycle.operators.ranking.with_row_number`).
    """
    keys = [F.col(c).asc_nulls_first() for c in (*order, *TIE_BREAK)]
    numbered = with_row_number(raw, keys, "row_id", keep=STAGED_COLUMNS[1:])
    return standardize_codes(numbered).select(*STAGED_COLUMNS)


def guest_lines(staged: DataFrame) -> DataFrame:
    """Staged lines without a customer id (guest sales and stock adjustments)."""
    return staged.filter(F.col("customer_id").isNull())


def _as_text(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return c
    return c.cast("string")


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, data_type, row_count, non_null_count, max_value``.

    All counts and maxima come from a single aggregation pass; the wide result
    row is then turned into one row per column.  Maxima are written as text:
    numbers in plain form, timestamps as ``yyyy-MM-dd HH:mm:ss[.fff]``, strings
    by code point order.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f.name)).alias(f"_n{i}"))
        aggs.append(F.max(F.col(f.name)).alias(f"_m{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"),
            F.col(f"_n{i}").alias("non_null_count"),
            F.col(f"_m{i}").cast("string").alias("max_value"),
        )
        for i, f in enumerate(fields)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def sample_lines(staged: DataFrame, n: int = 100_000, seed: int = 42) -> DataFrame:
    """Repeatable sample of exactly ``min(n, rows)`` staged lines with a customer, without replacement.

    Each line gets a score from a hash of ``(seed, row_id)``; the sample is the
    ``n`` lines with the lowest (score, row_id).  It depends only on the data,
    ``n`` and ``seed``, never on partitioning.  Lines above a score threshold
    that keeps about ``n`` plus a safety margin are dropped before the exact
    numbering, so only about ``n`` rows are sorted.
    """
    buying = staged.filter(F.col("customer_id").isNotNull())
    scored = buying.withColumn("_score", F.xxhash64(F.lit(seed), F.col("row_id")))
    total = buying.count()
    if total <= n:
        return buying
    margin = n + 10 * math.sqrt(n) + 100
    # Keep scores in the lowest ``margin / total`` share of the 64-bit hash range.
    cut = min(2**63 - 1, int(-(2**63) + min(1.0, margin / total) * 2**64))
    candidates = scored.filter(F.col("_score") <= F.lit(cut))
    if candidates.count() < n:
        candidates = scored
    ranked = with_row_number(candidates, [F.col("_score"), F.col("row_id")], "_pick")
    return ranked.filter(F.col("_pick") <= n).select(*staged.columns)


# --- Reference SQL (DuckDB) over invoice_lines.

STAGED_LINES_CTE = """
staged AS (
    SELECT row_number() OVER (
               ORDER BY loaded_at NULLS FIRST, source_file NULLS FIRST, source_row NULLS FIRST,
                        invoice NULLS FIRST, stock_code NULLS FIRST, description NULLS FIRST,
                        quantity NULLS FIRST, invoice_date NULLS FIRST, price NULLS FIRST,
                        customer_id NULLS FIRST, country NULLS FIRST)::BIGINT AS row_id,
           upper(invoice) AS invoice, upper(stock_code) AS stock_code, description, quantity, invoice_date,
           price, customer_id, country
    FROM invoice_lines
)"""

STAGE_INVOICE_LINES_SQL = f"WITH {STAGED_LINES_CTE}\nSELECT * FROM staged"

GUEST_LINES_SQL = f"WITH {STAGED_LINES_CTE}\nSELECT * FROM staged WHERE customer_id IS NULL"

PROFILE_INVOICE_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, '{kind}' AS data_type, count(*)::BIGINT AS row_count, "
    f"count({name})::BIGINT AS non_null_count, CAST(max({name}) AS VARCHAR) AS max_value FROM invoice_lines"
    for name, kind in [
        ("invoice", "string"),
        ("stock_code", "string"),
        ("description", "string"),
        ("quantity", "int"),
        ("invoice_date", "timestamp_ntz"),
        ("price", "decimal(10,3)"),
        ("customer_id", "bigint"),
        ("country", "string"),
        ("source_file", "string"),
        ("source_row", "bigint"),
        ("loaded_at", "timestamp_ntz"),
    ]
)
