"""Declared schemas of the input tables and readers that enforce them.

The store database has four tables (customers, products, orders and order
items); invoice lines arrive from the store workbooks.  Readers never infer
types: a file whose columns or types differ from the declared schema is
rejected instead of being silently coerced.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DecimalType(10, 3)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

#: Columns of a staged invoice line: the raw line minus its load metadata, plus ``row_id``.
STAGED_COLUMNS = [
    "row_id",
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]

CUSTOMERS_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("country", T.StringType())]
)
PRODUCTS_SCHEMA = T.StructType(
    [T.StructField("product_id", T.StringType()), T.StructField("product_name", T.StringType())]
)
ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
    ]
)
ORDER_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DecimalType(10, 3)),
    ]
)

#: File names of the store database tables inside a data folder.
STORE_TABLE_FILES = {
    "customers": "buyers",
    "products": "catalog",
    "orders": "store_orders",
    "items": "store_order_items",
}
INVOICE_LINES_FILE = "invoice_lines"


class SchemaMismatchError(ValueError):
    """A file's columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


#: For each type, a value that no table holds.
NEVER = {
    "string": "'\\u0000 missing'",
    "int": "-2147483648",
    "bigint": "-9223372036854775808L",
    "decimal(10,3)": "CAST(-9999999.999 AS DECIMAL(10,3))",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:00'",
}


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the Parquet files of ``path`` with ``schema``; raise :class:`SchemaMismatchError` if any file disagrees.

    Tasks read the footers of all files and merge their columns, which shows other types
    and further columns.  A second look finds files that lack a column.  Neither reads rows
    of files that fit.
    """
    try:
        found = spark.read.option("mergeSchema", True).parquet(path)
        shape = _shape(found.schema)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatchError(f"{path}: its files do not agree with each other") from error
    if shape != _shape(schema):
        raise SchemaMismatchError(f"{path}: expected {schema.simpleString()}, found {found.schema.simpleString()}")
    if len(found.inputFiles()) > 1:
        lacking = _files_lacking_a_column(spark, path, schema)
        if lacking:
            raise SchemaMismatchError(f"{path}: columns of {schema.simpleString()} are missing in {', '.join(lacking)}")
    return spark.read.schema(schema).parquet(path)


def _files_lacking_a_column(spark: SparkSession, path: str, schema: T.StructType, most: int = 5) -> list[str]:
    """Some of the files of ``path`` that do not have all columns of ``schema``.

    Spark fills a missing column with its default.  Where files have the column, their
    statistics show that they do not hold this value, and no row is read.
    """
    defaults = {field.name: NEVER[field.dataType.simpleString()] for field in schema.fields}
    filled = T.StructType([
        T.StructField(f.name, f.dataType, True, {"CURRENT_DEFAULT": defaults[f.name], "EXISTS_DEFAULT": defaults[f.name]}) for f in schema.fields
    ])
    missing = " or ".join(f"`{name}` = {value}" for name, value in defaults.items())
    files = spark.read.schema(filled).parquet(path).filter(missing).select("_metadata.file_path").distinct().limit(most)
    return sorted(row.file_path for row in files.collect())


#: Headed CSV as databases read it: quotes are doubled, null is nothing and empty text is ``""``.
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
#: With another text for null, the reader tells a field without text from an empty one.
CSV_READING = {"multiLine": True, "nullValue": "\u0000 null"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files as this library writes them.

    With ``schema`` the columns get those types; without it Spark infers them,
    which costs an extra pass over the files.  Text may hold line breaks, so
    files are read in parallel but none is split.
    """
    reader = spark.read.options(**CSV_FORMAT, **CSV_READING)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines of a data folder, with the declared schema."""
    return read_declared(spark, table_path(data_dir, INVOICE_LINES_FILE), INVOICE_LINES_SCHEMA)


@dataclass(frozen=True)
class StoreTables:
    """The four tables of the store database."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> StoreTables:
        """Read the store tables of a data folder with their declared schemas."""
        schemas = {
            "customers": CUSTOMERS_SCHEMA,
            "products": PRODUCTS_SCHEMA,
            "orders": ORDERS_SCHEMA,
            "items": ORDER_ITEMS_SCHEMA,
        }
        return cls(
            **{
                role: read_declared(spark, table_path(data_dir, STORE_TABLE_FILES[role]), schemas[role])
                for role in schemas
            }
        )

    def register_views(self, prefix: str = "") -> None:
        """Expose the tables to ``spark.sql`` as temporary views."""
        for role in ("customers", "products", "orders", "items"):
            getattr(self, role).createOrReplaceTempView(f"{prefix}{STORE_TABLE_FILES[role]}")
