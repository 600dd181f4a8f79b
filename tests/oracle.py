"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame

TABLES = ("invoice_lines", "buyers", "catalog", "store_orders", "store_order_items")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the data folder's tables registered as views under their names."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return ("",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", round(value, 9) if abs(value) < 1e6 else float(f"{value:.12g}"))
    if isinstance(value, decimal.Decimal):
        return ("f", round(float(value), 9))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("f", float(value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("t", value.isoformat())
    return ("s", str(value))


def rows_of(records) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in records)


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same rows (any order) with the same column names."""
    expected_rel = con.sql(sql)
    expected_cols = [c.lower() for c in expected_rel.columns]
    got_cols = [c.lower() for c in df.columns]
    if expected_cols != got_cols:
        return False, f"columns differ: spark {got_cols} vs sql {expected_cols}"
    got = rows_of(df.collect())
    expected = rows_of(expected_rel.fetchall())
    if got == expected:
        return True, f"{len(got)} rows"
    got_set, expected_set = set(got), set(expected)
    missing = [r for r in expected if r not in got_set][:3]
    extra = [r for r in got if r not in expected_set][:3]
    return False, f"spark {len(got)} rows vs sql {len(expected)}; only in sql {missing}; only in spark {extra}"
