"""A Merkle manifest of a dataset: one root digest, and for each row a witness that ties it to the root."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcycle.llm.storage import saved
from retailcycle.operators.ranking import with_row_number

#: How many neighbouring nodes have one parent.
ARITY = 3
#: Levels of the part of a tree that one task builds, from at most ARITY ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 8

WITNESS = "array<struct<before:string,after:string>>"


def record_digest(values: Sequence[Column | str]) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` if it is null."""

    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def folded(digest: Column | str, witness: Column | str) -> Column:
    """The root that a row's ``digest`` leads to together with the digests beside its path."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(witness, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_digest(witness: Column | str) -> Column:
    """Digest of all digests in a witness, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)


class GrowingTree:
    """Takes nodes one after the other; the witness of each grows whenever its open subtree gets the last sibling."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        self._open: list[list[tuple[str, range]]] = [[]]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, range(len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, digest: str, leaves: range) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append((digest, leaves))
        if len(self._open[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Give the open nodes of a level their parent, and all leaves below them their new siblings."""
        nodes, self._open[level] = self._open[level], []
        digests = [digest for digest, _ in nodes]
        for at, (_, leaves) in enumerate(nodes):
            step = ("".join(digests[:at]), "".join(digests[at + 1 :]))
            for leaf in leaves:
                self.witnesses[leaf].append(step)
        parent = sha256("".join(digests).encode()).hexdigest()
        self._add(level + 1, parent, range(nodes[0][1].start, nodes[-1][1].stop))

    def close(self, levels: int | None = None) -> str:
        """Complete what is open up to a number of levels, or else until one node is left, and return that node."""
        level = 0
        while level != levels and (levels or len(self._open[level]) > 1 or any(self._open[level + 1 :])):
            if self._open[level]:
                self._complete(level)
            level += 1
        return self._open[level][0][0]


def with_witnesses(nodes: DataFrame) -> DataFrame:
    """``tree``, ``position``, ``witness`` and ``root`` of all nodes of many trees.

    ``nodes`` holds ``tree``, ``position`` (from 0), ``size`` (nodes of the tree) and
    ``digest``.  A task builds the part of a tree above one block of neighbours.  The tops
    of the blocks are then nodes like any other, appended to trees that are smaller by the
    size of a block, so one huge tree is spread over all tasks.
    """
    block_size = ARITY**BLOCK_LEVELS

    def grow(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        tree = GrowingTree()
        for digest in rows["digest"].to_pylist():
            tree.append(digest)
        root = tree.close(BLOCK_LEVELS if rows["size"][0].as_py() > block_size else None)
        ends = [0]
        for witness in tree.witnesses:
            ends.append(ends[-1] + len(witness))
        before, after = zip(*chain.from_iterable(tree.witnesses)) if ends[-1] else ((), ())
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        return rows.select(["tree", "position", "size"]).append_column(
            "witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)
        ).append_column("root", pa.array([root] * len(rows), pa.string()))

    block = F.floor(F.col("position") / block_size)
    grown = saved(
        nodes.select("tree", "position", "size", "digest")
        .groupBy("tree", block)
        .applyInArrow(lambda rows: grow(rows), f"tree long, position long, size long, witness {WITNESS}, root string"),
        "witnesses",
    )
    if (grown.agg(F.max("size")).first()[0] or 0) <= block_size:
        return grown.drop("size")
    tops = grown.filter(F.col("position") % block_size == 0).select(
        "tree", block.alias("position"), F.ceil(F.col("size") / block_size).alias("size"), F.col("root").alias("digest")
    )
    above = with_witnesses(tops).select("tree", F.col("position").alias("_block"), F.col("witness").alias("_above"), F.col("root").alias("_root"))
    return grown.withColumn("_block", block).join(above, ["tree", "_block"]).select(
        "tree", "position", F.concat("witness", "_above").alias("witness"), F.col("_root").alias("root")
    )


def merkle_manifest(leaves: DataFrame, group: str = "source", order: str = "doc_id") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``witness``; columns with these names are replaced.

    ``leaves`` holds the digest ``leaf`` of every row.  The rows of each ``group`` form a tree
    in the order of ``order``, and the roots of the groups, in the order of ``group``, form
    the tree above them.  Neighbours have a parent by threes, the last of a level by fewer.
    ``witness`` lists the digests beside the path from the leaf to ``root``, level by level.

    A null group is a group like any other and comes first, as do null values of ``order``.
    Rows tied in the order follow their digests, so equal rows change places without effect.
    An empty table gives an empty manifest.
    """
    leaves = leaves.drop("subroot", "root", "witness")
    keys = [F.col(group).asc_nulls_first(), F.col(order).asc_nulls_first(), F.col("leaf").asc()]
    numbered = saved(with_row_number(leaves, keys, "_number"), "leaves")
    groups = numbered.groupBy(group).agg(F.min("_number").alias("_tree"), F.count("*").alias("_size"))
    # The number of a group's first row names its tree; groups are in the order of these numbers.
    groups = saved(with_row_number(groups, ["_tree"], "_place").withColumnRenamed(group, "_group"), "groups")
    placed = numbered.join(groups, F.col(group).eqNullSafe(F.col("_group")))
    in_groups = with_witnesses(placed.select(
        F.col("_tree").alias("tree"), (F.col("_number") - F.col("_tree")).alias("position"), F.col("_size").alias("size"), F.col("leaf").alias("digest")
    ))
    subroots = in_groups.filter("position = 0").select(F.col("tree").alias("_tree"), F.col("root").alias("subroot"))
    tops = saved(groups.join(subroots, "_tree").select("_tree", "_place", "subroot"), "subroots")
    above = with_witnesses(tops.select(
        F.lit(0).cast("long").alias("tree"), (F.col("_place") - 1).alias("position"),
        F.lit(tops.count()).cast("long").alias("size"), F.col("subroot").alias("digest"),
    ))
    named = tops.join(above, F.col("_place") - 1 == F.col("position")).select(
        F.col("_tree").alias("tree"), "subroot", "root", F.col("witness").alias("_above")
    )
    witnesses = in_groups.drop("root").join(named, "tree").select(
        (F.col("tree") + F.col("position")).alias("_number"), "subroot", "root", F.concat("witness", "_above").alias("witness")
    )
    return numbered.join(witnesses, "_number").drop("_number")
