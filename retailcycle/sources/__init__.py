"""Readers and writers: declared-schema tables, store workbooks, CSV reports and the output warehouse."""

from retailcycle.sources.tables import (
    INVOICE_LINES_SCHEMA,
    STAGED_COLUMNS,
    SchemaMismatchError,
    StoreTables,
    read_csv,
    read_declared,
    read_invoice_lines,
)

__all__ = [
    "INVOICE_LINES_SCHEMA",
    "STAGED_COLUMNS",
    "SchemaMismatchError",
    "StoreTables",
    "read_csv",
    "read_declared",
    "read_invoice_lines",
]
