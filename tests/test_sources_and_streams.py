"""Declared-schema reads, table replacement, and the streaming jobs across restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailcycle.sources.tables import (
    INVOICE_LINES_SCHEMA,
    SchemaMismatchError,
    read_declared,
    read_invoice_lines,
)
from retailcycle.sources.warehouse import TableStore


def test_declared_schema_rejects_other_types(spark):
    folder = tempfile.mkdtemp(prefix="retailcycle-schema-")
    spark.createDataFrame([("1", 2.5)], "invoice string, quantity double").write.parquet(f"{folder}/t")
    with pytest.raises(SchemaMismatchError):
        read_declared(spark, f"{folder}/t", INVOICE_LINES_SCHEMA)


FAULTS = {
    "missing column": lambda lines: lines.drop("price"),
    "further column": lambda lines: lines.withColumn("more", F.lit(1)),
    "other type": lambda lines: lines.withColumn("quantity", F.col("quantity").cast("double")),
}


@pytest.mark.parametrize("fault", FAULTS)
@pytest.mark.parametrize("first", [True, False])
def test_one_bad_file_among_good_ones_is_rejected(spark, data_root, tmp_path, fault, first):
    lines = read_invoice_lines(spark, f"{data_root}/sf0.001").limit(50)
    other = FAULTS[fault](lines)
    table = str(tmp_path / "invoice_lines.parquet")
    for part in (other, lines) if first else (lines, other):
        part.coalesce(1).write.mode("append").parquet(table)
    with pytest.raises(SchemaMismatchError):
        read_invoice_lines(spark, str(tmp_path))


def test_good_files_are_accepted_even_with_a_column_of_nulls(spark, data_root, tmp_path):
    lines = read_invoice_lines(spark, f"{data_root}/sf0.001").limit(50)
    for part in (lines, lines.withColumn("price", F.lit(None).cast("decimal(10,3)"))):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "invoice_lines.parquet"))
    assert read_invoice_lines(spark, str(tmp_path)).count() == 100


def test_rerun_replaces_table(spark):
    first = TableStore(spark, database="retailcycle_test_replace")
    first.save(spark.createDataFrame([(1,), (2,)], "x int"), "t")
    second = TableStore(spark, database="retailcycle_test_replace")
    table = second.save(spark.createDataFrame([(3,)], "x int"), "t")
    assert [r.x for r in table.collect()] == [3]
    assert [r.x for r in spark.table("retailcycle_test_replace.t").collect()] == [3]


def _split_by_load_time(spark, data_root, folder):
    lines = read_invoice_lines(spark, f"{data_root}/sf0.001")
    cut = lines.select(F.percentile_approx("loaded_at", 0.5)).collect()[0][0]
    early = lines.filter(F.col("loaded_at") < F.lit(cut))
    late = lines.filter(F.col("loaded_at") >= F.lit(cut))
    # Rows delivered twice: an exact copy of some late rows arrives in a second file.
    twice = late.filter(F.col("source_row") % 7 == 0)
    return lines, early, late, twice


def test_read_csv_round_trips_quotes_and_types(spark, tmp_path):
    from retailcycle.sources import read_csv

    df = spark.createDataFrame([(1, 'say "hi", twice'), (2, None)], "n int, text string")
    path = str(tmp_path / "report")
    df.coalesce(1).write.option("header", True).option("escape", '"').csv(path)
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["n"] == "int"
    assert sorted(tuple(r) for r in inferred.collect()) == [(1, 'say "hi", twice'), (2, None)]
    declared = read_csv(spark, path, df.schema)
    assert declared.schema == df.schema


def test_exported_lines_come_back_exactly(spark):
    store = TableStore(spark, database="retailcycle_test_export")
    # Made up for the test: text that is hard to keep apart in CSV.
    texts = [None, "", " a ", "a,b", 'say "hi"', '"', "back\\slash", "end\\", "two\nlines", "cr\r\nlf", "\r", "\n", "é", "null", "\\N", "#x", "\t"]
    when = dt.datetime(2011, 1, 2, 3, 4, 5, 678901)
    lines = spark.createDataFrame(
        [(text, i % 3 or None, when, Decimal("1.230")) for i, text in enumerate(texts)], "text string, n int, at timestamp_ntz, price decimal(10,3)"
    ).repartition(3)
    for _ in range(2):
        found = TableStore(spark, database="retailcycle_test_export").export_csv(lines, "lines", rows_per_file=2)
        assert found.schema == lines.schema
        assert Counter(found.collect()) == Counter(lines.collect()) == Counter(store.read("lines").collect())
