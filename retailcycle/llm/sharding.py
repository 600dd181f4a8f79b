"""Randomly ordered shards of a corpus, by a shuffle in two passes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Bytes that a row needs besides its text.
ROW_BYTES = 16


def text_bytes(text: str = "text") -> Column:
    """Size of a row: UTF-8 bytes of its text (none if null) and a fixed part."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """Shard of a key: the one whose seeded hash together with the key is highest.

    A further shard only takes over the keys for which it is highest itself; no key
    moves between the others.  Null keys share one shard.
    """
    ranked = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda shard: F.struct(F.xxhash64(key, shard, F.lit(seed)).alias("rank"), shard.alias("shard")),
    )
    return F.array_max(ranked)["shard"]


def write_shuffled_shards(
    docs: DataFrame, path: str, shards: int = 40, bucket_bytes: int = 64 << 20, seed: int = 0
) -> DataFrame:
    """Write all rows in random order to ``path``, one folder per shard, and return the table.

    Pass one scatters rows by seeded hashes of ``doc_id`` and text over buckets of about
    ``bucket_bytes``, a whole number of them for each shard.  Pass two puts each bucket
    in a seeded Fisher-Yates order and writes it.  One task holds one bucket in memory.

    Adds ``shard`` and ``slot``, the row's position in its shard, without gaps from 0;
    input columns with these names are replaced.  Null ids and texts are rows like any
    other, repeated rows each get a slot, and an empty table gives an empty one.
    """
    docs = docs.drop("shard", "slot")
    spark = docs.sparkSession
    total = docs.agg(F.sum(text_bytes())).first()[0] or 0
    per_shard = max(1, -(-total // (shards * bucket_bytes)))
    part = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed + 1)), F.lit(per_shard)) if per_shard > 1 else F.lit(0)
    placed = docs.withColumns(
        {"shard": shard_of(F.col("doc_id"), shards, seed), "_part": part.cast("long")}
    )

    counts = placed.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first_slots = counts.select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))

    placed = placed.join(first_slots, ["shard", "_part"]).select(*placed.columns, "_first")
    schema = StructType([*placed.schema.fields, StructField("slot", LongType())])

    def in_random_order(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.take(pa.compute.sort_indices(rows, [("doc_id", "ascending")]))
        shard, bucket = (value.as_py() for value in key)
        slots = np.random.default_rng([seed, shard, bucket]).permutation(len(rows)) + rows["_first"][0].as_py()
        return rows.append_column("slot", pa.array(slots, pa.int64()))

    (
        placed.groupBy("shard", "_part")
        .applyInArrow(in_random_order, schema)
        .drop("_part", "_first")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
    written = StructType([f for f in schema.fields if f.name not in ("_part", "_first", "shard")] + [schema["shard"]])
    return spark.read.schema(written).parquet(path)
