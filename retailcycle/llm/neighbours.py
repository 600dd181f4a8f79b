"""Near-duplicate vectors, found by descent through neighbours of neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from retailcycle.llm.components import connected_components
from retailcycle.llm.storage import saved

SKETCH_BITS = 384
BAND_BITS = 16
#: Vectors that one task compares with as many others at once.
BLOCK = 1024
#: Vectors that are compared with all others to find out whether links were missed.
AUDITED = 256


def with_sketches(vectors: DataFrame) -> DataFrame:
    """Usable rows with ``sketch``: on which side of 384 random planes the vector lies, in bands of 16 bits.

    Vectors that are null, zero, or hold null or non-finite components are left out.
    """

    @F.pandas_udf("array<int>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            found: list[np.ndarray | None] = []
            for vector in batch:
                values = np.array([np.nan] if vector is None else vector, float)
                if not (np.isfinite(values).all() and values.any()):
                    found.append(None)
                    continue
                if len(values) not in planes:
                    planes[len(values)] = np.random.default_rng(11).standard_normal((SKETCH_BITS, len(values)))
                sides = np.packbits(planes[len(values)] @ (values / np.abs(values).max()) > 0)
                found.append(sides.view(">u2").astype(np.int32))
            yield pd.Series(found)

    return vectors.withColumn("sketch", sketch("embedding")).filter("sketch is not null")


def sketch_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)


def by_band(nodes: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """A row for each band of each sketch, and windows over the vectors of one label that have an equal band."""
    banded = nodes.select("*", F.posexplode("sketch").alias("band", "value"))
    # A frequent band value is cut by the next band, so that no group holds a large share of the rows.
    finer = F.pmod(F.get("sketch", (F.col("band") + 1) % (SKETCH_BITS // BAND_BITS)), F.lit(16))
    return banded, Window.partitionBy("label", "band", "value", finer)


def first_neighbours(nodes: DataFrame) -> DataFrame:
    """A start for the descent: vectors of one label that follow each other among those with an equal band."""
    banded, alike = by_band(nodes.select("label", "node", "sketch"))
    order = alike.orderBy("sketch", "node")
    follows = [F.struct(F.lead("node", k).over(order).alias("node"), F.lead("sketch", k).over(order).alias("sketch")) for k in (1, 2)]
    ordered = banded.select("node", "sketch", F.array(*follows).alias("others"))
    pairs = ordered.select("node", "sketch", F.explode("others").alias("other")).filter("other.node is not null")
    return pairs.select(F.struct("node", "sketch").alias("a"), F.col("other").alias("b")).distinct()


def neighbours_outside(nodes: DataFrame) -> DataFrame:
    """A start for the descent between groups: the last vector before and the first after each one that is of another ``component``."""
    banded, alike = by_band(nodes.select("label", "node", "sketch", "component"))
    here, sides = F.struct("node", "sketch"), []
    for order in (alike.orderBy("sketch", "node"), alike.orderBy(F.desc("sketch"), F.desc("node"))):
        border = F.when(F.lag("component").over(order) != F.col("component"), F.lag(here).over(order))
        last = F.last("border", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        sides.append(banded.withColumn("border", border).select(here.alias("a"), last.alias("b")).filter("b is not null"))
    return sides[0].unionByName(sides[1]).distinct()


def nearest(pairs: DataFrame, size: int) -> DataFrame:
    """The ``size`` nearest of the neighbours ``b`` that ``pairs`` give each ``a``, by distance of their sketches."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    ranked = both.withColumn("distance", sketch_distance(F.col("a.sketch"), F.col("b.sketch")))
    order = Window.partitionBy("a.node").orderBy("distance", "b.node")
    return ranked.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size).select("a", "b", "distance")


def descend(start: DataFrame, size: int, rounds: int, steps: DataFrame | None = None) -> DataFrame:
    """Lists of up to ``size`` near vectors ``b`` for each ``a``, refined through the neighbours of neighbours.

    The latter are looked up in the lists ``steps``, or else in those found so far.
    """
    graph = saved(nearest(start, size), "neighbours")
    for _ in range(rounds):
        ends = (steps or graph).select(F.col("a.node").alias("middle"), F.col("b").alias("c"))
        met = graph.select("a", F.col("b.node").alias("middle")).join(ends, "middle")
        further = met.select("a", F.col("c").alias("b")).filter("a.node != b.node")
        graph = saved(nearest(graph.select("a", "b").unionByName(further), size), "neighbours")
    return graph


def unit(vector: np.ndarray) -> np.ndarray:
    scaled = np.asarray(vector, float)
    scaled = scaled / np.abs(scaled).max()
    return scaled / np.sqrt((scaled * scaled).sum())


def may_link(similarity: float) -> Column:
    """Whether sketches differ in at most six standard deviations more bits than those of vectors just similar enough do on average."""
    share = np.arccos(similarity) / np.pi
    return F.col("distance") <= float(SKETCH_BITS * share + 6 * np.sqrt(SKETCH_BITS * share * (1 - share)))


def missed_links(members: DataFrame, similarity: float, seed: int) -> DataFrame:
    """Links ``a``, ``b`` from some vectors, chosen by a hash with ``seed``, to all of other components.

    ``members`` holds ``label``, ``node``, ``embedding`` and ``component``.
    """
    chosen = members.orderBy(F.xxhash64("node", F.lit(seed)), "node").limit(AUDITED).collect()
    audited = {
        label: (np.array([r.node for r in rows]), np.array([r.component for r in rows]), np.stack([unit(r.embedding) for r in rows]))
        for label in {r.label for r in chosen}
        if (rows := [r for r in chosen if r.label == label])
    }

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, nodes, components = (batch.column(name).to_numpy() for name in ("label", "node", "component"))
            vectors = batch.column("embedding").to_numpy(zero_copy_only=False)
            for label, (others, their_components, their_vectors) in audited.items():
                if len(at := np.flatnonzero(labels == label)):
                    near = np.stack([unit(v) for v in vectors[at]]) @ their_vectors.T >= similarity
                    a, b = np.nonzero(near & (components[at][:, None] != their_components))
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[at][a]), pa.array(others[b])], ["a", "b"])

    return members.select("label", "node", "embedding", "component").mapInArrow(compare, "a long, b long")


def close_groups(nodes: DataFrame, similarity: float, size: int, rounds: int) -> DataFrame:
    """``node`` and ``component`` of vectors that may link: no link leads from one component to another.

    A list full of vectors that may link can hide more of them.  Vectors with such a list are
    searched again for neighbours in other components only, and these components joined,
    until neither that search nor a comparison of some vectors with all others finds any.
    """
    close = saved(descend(first_neighbours(nodes), size, rounds).filter(may_link(similarity)), "close-vectors")
    full = close.groupBy(F.col("a.node").alias("node")).count().filter(F.col("count") >= size).select("node")
    crowded = saved(nodes.join(full, "node").select("label", "node", "sketch"), "crowded-vectors")
    ends = (F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    pairs = close.select(*ends)
    for attempt in count():
        groups = connected_components(pairs)
        between = descend(neighbours_outside(crowded.join(groups, "node")), size, rounds, close).filter(may_link(similarity))
        members = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        new = saved(between.select(*ends).unionByName(missed_links(members, similarity, attempt)), "new-pairs")
        if new.isEmpty():
            return groups
        pairs = groups.toDF("a", "b").unionByName(new)


def links_within(groups: DataFrame, similarity: float) -> DataFrame:
    """Links of all rows of ``groups`` (``component``, ``node``, ``embedding``, ``copies``), by exact cosines.

    Every vector is compared with its whole component, block by block.  For each ``node`` and
    block there is a row with the number ``near`` of rows it links to there, itself included,
    and the smallest node ``leader`` that links between the two blocks lead to.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ("component", "node", "embedding", "copies")
    left = placed.select(*columns, F.col("block").alias("i"), every.alias("j"), F.lit(True).alias("counted"))
    right = placed.select(*columns, every.alias("i"), F.col("block").alias("j"), F.lit(False).alias("counted"))

    def compare(rows: pa.Table) -> pa.Table:
        counted, nodes = rows["counted"].to_numpy(), rows["node"].to_numpy()
        vectors = np.stack([unit(v) for v in rows["embedding"].to_numpy()])
        near = vectors[counted] @ vectors[~counted].T >= similarity
        leaders = smallest_linked(near, nodes[counted], nodes[~counted])
        return pa.table({"node": nodes[counted], "near": near @ rows["copies"].to_numpy()[~counted], "leader": leaders})

    return left.unionByName(right).groupBy("component", "i", "j").applyInArrow(compare, "node long, near long, leader long")


def smallest_linked(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of the nodes ``left``, the smallest that the links ``near`` between ``left`` and ``right`` lead to."""
    none = np.iinfo(np.int64).max
    while True:
        right = np.minimum(right, np.where(near, left[:, None], none).min(0, initial=none))
        found = np.minimum(left, np.where(near, right, none).min(1, initial=none))
        if (found == left).all():
            return found
        left = found


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.98, size: int = 8, rounds: int = 2) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors of one label link if their cosine is at least ``similarity``.  ``n_links``
    counts the other rows a vector links to, ``component_id`` is the smallest ``vec_id``
    that links lead to, itself included, and ``kept`` marks the row with that id.

    Equal vectors are one node of the graph.  Each node starts with neighbours that share
    16 bits of a random-plane sketch, and ``rounds`` of looking at neighbours' neighbours
    keep its ``size`` nearest.  They only gather vectors that may link into groups, see
    :func:`close_groups`.  Within a group all cosines are computed exactly, in blocks, so no
    link is false and none is lost to a full list.  :func:`recall` measures what share of
    all links is found.

    Rows with a null label or a vector that is null, zero or not finite link with nothing
    and keep themselves.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", "embedding", "label", F.xxhash64("label", "embedding").alias("node"))
    usable = with_sketches(rows.filter("label is not null"))
    # Vectors of different lengths never link, so the length is part of the label.
    nodes = saved(
        usable.groupBy("node").agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
            F.first(F.xxhash64("label", F.size("embedding"))).alias("label"),
            F.first("embedding").alias("embedding"), F.first("sketch").alias("sketch"),
        ),
        "vectors",
    )
    groups = close_groups(nodes, similarity, size, rounds)
    compared = saved(links_within(groups.join(nodes.select("node", "embedding", "copies"), "node"), similarity), "links")
    counts = compared.groupBy("node").agg((F.sum("near") - 1).alias("n_links"))
    linked_nodes = connected_components(compared.select("node", "leader"))
    members = saved(
        nodes.select("node", "first_id", "copies").join(counts, "node", "left").join(linked_nodes, "node", "left").select(
            "node", "first_id", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
        ),
        "members",
    )
    named = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = members.join(named, "component").select("node", "n_links", "component_id")
    usable_ids = usable.select("vec_id", "node").withColumnRenamed("vec_id", "_id")
    linked = usable_ids.join(found, "node").select(F.col("_id").alias("vec_id"), "n_links", "component_id")
    alone = rows.join(nodes.select("node"), "node", "left_anti").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def recall(vectors: DataFrame, found: DataFrame, similarity: float = 0.98, every: int = 100) -> float:
    """Share of the links of all rows whose ``vec_id`` is divisible by ``every`` that ``found`` counts.

    These rows are compared with all others by brute force, spread over all tasks.
    """
    queries = vectors.filter(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query"), "label", F.col("embedding").alias("other"))

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([len(x) == len(y) and float(unit(x) @ unit(y)) >= similarity for x, y in zip(a, b)], dtype=bool)

    usable = lambda c: F.expr(f"exists({c}, x -> x != 0) and forall({c}, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    pairs = vectors.join(queries, "label").filter("vec_id != query").filter(usable("embedding") & usable("other"))
    true = pairs.filter(linked("embedding", "other")).groupBy("query").count()
    counts = true.join(found, true["query"] == found["vec_id"]).agg(F.sum("count"), F.sum(F.least("count", "n_links"))).first()
    return counts[1] / counts[0] if counts[0] else 1.0
