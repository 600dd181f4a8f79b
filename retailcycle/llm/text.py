"""Column expressions on whole texts, evaluated by Spark itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column | str) -> Column:
    """Words of a text: what stands between ASCII white space.  Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def by_bucket(values: DataFrame, buckets: int) -> Column:
    """The ``value`` of every ``bucket`` from 0 up to ``buckets`` as one array; null where there is none.

    The array is a scalar subquery: computed once and sent to all tasks, so ``buckets``
    bounds its size.  Spark allows none inside a lambda function.  Add it as a column and
    use that column in a single expression, where Spark then puts the array itself.
    """
    every = values.sparkSession.range(buckets).select(F.col("id").alias("bucket")).join(values, "bucket", "left")
    entries = F.sort_array(F.collect_list(F.struct("bucket", "value")))
    return every.agg(F.transform(entries, lambda entry: entry["value"])).scalar()


def may_be_among(key: str, keys: DataFrame) -> Column:
    """Whether the hash ``key`` may be one of ``keys``, a written table with a column of that name.

    Never false for one of them, and rarely true for others.  As a filter before a join with
    ``keys``, it spares the shuffle of rows that find no partner there.  It takes 16 to 32 bits
    a key, but never more than 8 MB.
    """
    buckets = 1 << min(20, (keys.count() // 4).bit_length())
    bucket = F.col(key).bitwiseAND(buckets - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, 58).cast("int"))
    values = keys.groupBy(bucket.alias("bucket")).agg(F.bit_or(bit).alias("value"))
    return F.coalesce(F.get(by_bucket(values, buckets), bucket.cast("int")).bitwiseAND(bit) != 0, F.lit(False))
