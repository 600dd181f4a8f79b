"""Exact global numbering, equal-count tiles and previous-row lookups without a one-task window.

``row_number().over(Window.orderBy(...))`` and ``ntile`` without a partition
clause move every row into a single task, and ``lag`` partitioned by a
customer puts a customer that owns a third of the data into one task.  These
helpers give the same answers with work spread over all tasks:

1. ``orderBy`` range-partitions and sorts the rows.  Range partitioning on the
   full sort key splits even one hot group across many partitions.
2. Each row's position inside its partition comes from
   ``monotonically_increasing_id`` (partition index in the upper bits, position
   in the lower 33 bits), and the result is written to the shared checkpoint
   folder so that both reads below see the same positions.  Parquet takes a
   fraction of the space of a checkpoint, and sizes are read from one column.
3. Partition sizes (one row per partition) become running offsets.  That table
   has as many rows as there are partitions, so broadcasting it is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcycle.functions.scalars import with_scalars
from retailcycle.sources.warehouse import written

_PART = "_rc_part"
_POS = "_rc_pos"
_OFFSET = "_rc_offset"


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str = "row_number", keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Add ``name`` = 1..N in the order given by ``order`` (rows tied on every key get some order).

    Columns that only the order needs can be left out of ``keep``.
    """
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    tagged = written(df.orderBy(*order).select(*keep, part.alias(_PART), position.alias(_POS)), "numbered")
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rc_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_rc_n").over(before), F.lit(0)).alias(_OFFSET))
    numbered = tagged.join(F.broadcast(offsets), _PART)
    return numbered.withColumn(name, (F.col(_OFFSET) + F.col(_POS) + 1).cast("long")).drop(
        _PART, _POS, _OFFSET
    )


def tile_of_rank(rank: Column, total: Column, tiles: int) -> Column:
    """Tile 1..tiles of ``rank`` among ``total`` rows, as SQL ``ntile`` assigns it.

    With ``q = total div tiles`` and ``m = total mod tiles`` the first ``m`` tiles
    hold ``q + 1`` rows and the rest ``q``; fewer rows than tiles give tiles 1..total.
    """
    k = F.lit(tiles).cast("long")
    q = F.call_function("div", total, k)
    m = total - q * k
    big = m * (q + 1)
    first = F.call_function("div", rank - 1, q + 1) + 1
    rest = m + F.call_function("div", rank - 1 - big, F.nullif(q, F.lit(0))) + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")


def with_ntile(df: DataFrame, order: Sequence[Column | str], tiles: int, name: str) -> DataFrame:
    """Add ``name``: equal-count tiles 1..tiles in ``order``, larger tiles first, like ``ntile``."""
    ranked = with_row_number(df, order, "_rc_rank")
    total = ranked.agg(F.count(F.lit(1)).alias("_rc_total"))
    return (
        with_scalars(ranked, total)
        .withColumn(name, tile_of_rank(F.col("_rc_rank"), F.col("_rc_total"), tiles))
        .drop("_rc_rank", "_rc_total")
    )


def _null_safe_equal(left: Sequence[str], right: Sequence[str]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left, right, strict=True):
        cond = cond & F.col(a).eqNullSafe(F.col(b))
    return cond


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_cols: Sequence[str],
    prefix: str = "previous_",
) -> DataFrame:
    """Add ``prefix + col`` holding the previous row's values within each group, like ``lag(col, 1)``.

    The first row of a group gets nulls.  Rows are numbered once in
    (group, order) and joined to their predecessor on the row number, a key
    that is unique and therefore free of skew.
    """
    numbered = with_row_number(df, [*group_cols, *order_cols], "_rc_g")
    prev = numbered.select(
        (F.col("_rc_g") + 1).alias("_rc_g"),
        *[F.col(g).alias(f"_rc_prev_{g}") for g in group_cols],
        *[F.col(v).alias(f"_rc_prev_val_{v}") for v in value_cols],
    )
    joined = numbered.join(prev, "_rc_g", "left")
    same = _null_safe_equal(group_cols, [f"_rc_prev_{g}" for g in group_cols])
    out = joined
    for v in value_cols:
        out = out.withColumn(prefix + v, F.when(same, F.col(f"_rc_prev_val_{v}")))
    return out.drop("_rc_g", *[f"_rc_prev_{g}" for g in group_cols], *[f"_rc_prev_val_{v}" for v in value_cols])


def with_rank_in_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], name: str
) -> DataFrame:
    """Add ``name`` = 1..n within each group in ``order_cols``, like a partitioned ``row_number``.

    Each group's first global number comes from a partial aggregate, so even a
    group holding most rows is never sorted or buffered in one task.
    """
    numbered = with_row_number(df, [*[F.col(g).asc_nulls_first() for g in group_cols], *order_cols], "_rc_g")
    starts = numbered.groupBy(*group_cols).agg(F.min("_rc_g").alias("_rc_start"))
    starts = starts.select(*[F.col(g).alias(f"_rc_s_{g}") for g in group_cols], "_rc_start")
    joined = numbered.join(starts, _null_safe_equal(group_cols, [f"_rc_s_{g}" for g in group_cols]))
    return joined.withColumn(name, (F.col("_rc_g") - F.col("_rc_start") + 1).cast("int")).drop(
        "_rc_g", "_rc_start", *[f"_rc_s_{g}" for g in group_cols]
    )


def with_last_in_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], value: str, name: str
) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` up to each row of its group, like ``last(value, ignore nulls)``.

    A group spread over several partitions of the sorted rows gets its value from within
    the partition, or else from the last earlier partition that has one.
    """
    keys = [F.col(g).asc_nulls_first() for g in group_cols]
    tagged = written(df.orderBy(*keys, *order_cols).select(
        "*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_POS)
    ), "ordered")
    so_far = Window.partitionBy(*group_cols, _PART).orderBy(_POS)
    earlier = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    ends = tagged.groupBy(*group_cols, _PART).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(_POS))).alias("_rc_end"))
    carried = ends.withColumn("_rc_carried", F.last("_rc_end", ignorenulls=True).over(earlier)).filter("_rc_carried is not null")
    carried = carried.select(*[F.col(c).alias(f"_rc_c_{c}") for c in (*group_cols, _PART)], "_rc_carried")
    here = tagged.withColumn(name, F.last(value, ignorenulls=True).over(so_far))
    joined = here.join(carried, _null_safe_equal([*group_cols, _PART], [f"_rc_c_{c}" for c in (*group_cols, _PART)]), "left")
    return joined.withColumn(name, F.coalesce(name, "_rc_carried")).select(*df.columns, name)
