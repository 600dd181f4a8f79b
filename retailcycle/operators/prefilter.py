"""Finding the few rows that a join can touch, so that the others need not be shuffled for it.

Keys are hashed to places of a bitmap whose size is fixed, whatever the number of rows.  Spark
sends it to all tasks, and rows whose place is not set certainly have none of the keys.
Different keys can share a place, so an exact join has to follow for the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places of the bitmap, as a power of two: 2 MB of bits in 262,144 words.
PLACES = 24


def key_hash(keys: Sequence[str]) -> Column:
    """One number for the values of ``keys``; equal values, nulls included, have equal numbers."""
    return F.xxhash64(*keys)


def _word(number: Column) -> Column:
    return F.shiftright(F.pmod(number, F.lit(1 << PLACES)), 6)


def _bit(number: Column) -> Column:
    return F.pmod(number, F.lit(64)).cast("int")


def with_possible_match(rows: DataFrame, keys: Sequence[str], hashes: DataFrame, name: str) -> DataFrame:
    """``rows`` with the boolean ``name``: false only where the hash of ``keys`` is not in the first column of ``hashes``."""
    number = F.col(hashes.columns[0])
    set_bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(number))
    words = hashes.groupBy(_word(number).alias("_rc_word")).agg(F.bit_or(set_bit).alias("_rc_bits"))
    joined = rows.withColumn("_rc_hash", key_hash(keys)).join(F.broadcast(words), _word(F.col("_rc_hash")) == F.col("_rc_word"), "left")
    found = F.coalesce(F.getbit("_rc_bits", _bit(F.col("_rc_hash"))) == 1, F.lit(False))
    return joined.select(*rows.columns, found.alias(name))


def repeated_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hashes of ``keys`` that more than one row has."""
    return rows.groupBy(key_hash(keys).alias("_rc_hash")).agg(F.count("*").alias("_rc_n")).filter("_rc_n > 1").select("_rc_hash")
