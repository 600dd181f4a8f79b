"""Shards: every row once, gapless slots, moves only into a new shard."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from retailcycle.llm.sharding import shard_of, write_shuffled_shards
from retailcycle.llm.storage import new_folder


def test_each_row_has_one_slot_and_clashing_columns_are_replaced(spark):
    rows = [(i % 50 if i % 7 else None, None if i % 11 == 0 else f"text {i % 13}" * (i % 5), i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").withColumn("part", F.lit("kept"))
    found = write_shuffled_shards(docs, new_folder(spark, "t"), shards=7, bucket_bytes=300).collect()
    given = Counter((doc_id, text) for doc_id, text, _ in rows)
    assert Counter((row.doc_id, row.text) for row in found) == given
    slots: dict[int, list[int]] = {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())
    assert {row.part for row in found} == {"kept"}


def test_order_is_repeatable_and_depends_on_the_seed(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))

    def order(frame, seed):
        rows = write_shuffled_shards(frame, new_folder(spark, "t"), shards=3, seed=seed).collect()
        return sorted((row.shard, row.slot, row.doc_id) for row in rows)

    assert order(docs, 1) == order(docs.repartition(5), 1)
    assert order(docs, 1) != order(docs, 2)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    moved = (
        spark.range(5000)
        .select(shard_of(F.col("id"), 40).alias("before"), shard_of(F.col("id"), 41).alias("after"))
        .filter("before != after")
        .collect()
    )
    assert moved and {row.after for row in moved} == {40}


def test_empty_table_gives_an_empty_one(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert write_shuffled_shards(docs, new_folder(spark, "t")).count() == 0
