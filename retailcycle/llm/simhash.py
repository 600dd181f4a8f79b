"""SimHash near-duplicates, found through distances to reference fingerprints."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcycle.llm.components import connected_components
from retailcycle.llm.storage import saved

BITS = 64


def fingerprint_of(text: str | None, words: int = 3, seed: int = 42) -> int:
    """SimHash of a text as a signed 64-bit integer.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set if it is set
    in over half of the XXH64 hashes of all runs of ``words`` words, repeats included.
    A shorter text is one run; a text without words (or null) has fingerprint zero.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), seed) for run in runs], ">u8")
    set_bits = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)]
        set_bits += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


def document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def with_fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, the ``fingerprint`` of ``text``, and ``document``, a key of both id and text, of every row."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(text, words, seed) for text in texts], dtype="int64")

    return docs.select("doc_id", document_key().alias("document"), fingerprints("text").alias("fingerprint"))


def hamming(a: Column | str, b: Column | str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)) if isinstance(b, str) else F.col(a).bitwiseXOR(b))


def similar_fingerprints(fingerprints: DataFrame, max_bits: int = 2, spare: int = 3, references: int = 16) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    The pivot table holds each fingerprint's distances to reference fingerprints of two
    kinds.  Regional references are zero but for one bit; how much farther they are than
    the zero reference describes one bit, and together the bits of a region.  Of
    ``max_bits + spare`` regions, similar fingerprints have the same such coordinates in at
    least ``spare``, so pairs meet by an equality join on each choice of ``spare`` regions.
    Seeded random references then discard a pair when the largest difference between their
    coordinates is over ``max_bits`` (the triangle inequality: nothing similar is lost),
    and the survivors are compared bit by bit.
    """
    regions = np.array_split(np.arange(BITS), max_bits + spare)
    signed = lambda bits: sum(1 << int(bit) for bit in bits if bit < BITS - 1) - (1 << BITS - 1) * (BITS - 1 in bits)
    chosen = [np.concatenate(group) for group in combinations(regions, spare)]
    random = np.random.default_rng(7).integers(-(1 << 63), (1 << 63) - 1, references)

    def coordinates(bits: np.ndarray) -> Column:
        """Where the one-bit references of ``bits`` are nearer than zero is where the fingerprint has ones."""
        return F.col("fingerprint").bitwiseAND(F.lit(signed(bits)))

    table = fingerprints.select("fingerprint").distinct().select(
        "fingerprint",
        F.array(*(hamming("fingerprint", F.lit(int(r))).cast("tinyint") for r in random)).alias("distances"),
        F.posexplode(F.array(*map(coordinates, chosen))).alias("choice", "coordinates"),
    )
    left = table.select("choice", "coordinates", F.col("fingerprint").alias("a"), F.col("distances").alias("from_a"))
    right = table.select("choice", "coordinates", F.col("fingerprint").alias("b"), F.col("distances").alias("from_b"))
    apart = [F.abs(F.col("from_a")[i] - F.col("from_b")[i]) for i in range(references)]
    within_pivots = reduce(Column.__and__, (difference <= max_bits for difference in apart))
    met = left.join(right, ["choice", "coordinates"]).filter(F.col("a") < F.col("b"))
    return met.filter(within_pivots).filter(hamming("a", "b") <= max_bits).select("a", "b").distinct()


def simhash_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed), ``component_id``, ``document`` and ``component`` of every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable by links, itself included.
    Copies share a fingerprint and are one node of the graph, so a group of copies costs
    one row per document however large it is.  Null and blank texts have fingerprint
    zero and link like any other.  A row without an id gets the component of its
    fingerprint, which is null if no document near it has an id.  ``component`` names the
    group itself, which ids that occur twice may not, and ``document`` the id with its text.
    """
    rows = saved(with_fingerprints(docs, words, seed), "fingerprints")
    nodes = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(similar_fingerprints(nodes, max_bits))
    members = nodes.join(groups, nodes.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = saved(members.join(smallest, "component").select("fingerprint", "component_id", "component"), "named-fingerprints")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "document", "component")


def drop_near_copies(docs: DataFrame, words: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """One row of ``docs`` for each group of near copies: the one with the smallest ``doc_id``.

    Of rows with that id and different texts one is chosen by a hash.  Of rows that repeat an
    id and text, one stays.  A row without an id stays only where no near copy has one.
    """
    found = saved(simhash_duplicates(docs, words, max_bits, seed).select("doc_id", "document", "component"), "near-copies")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "document")
    leaders = found.groupBy("component").agg(F.min(order)["document"].alias("leader"))
    placed = found.join(leaders, "component")
    gone = placed.filter("document != leader").select(F.col("document").alias("_document")).distinct()
    kept = docs.withColumn("_document", document_key()).join(gone, "_document", "left_anti")
    repeated = saved(placed.filter("document = leader").groupBy(F.col("document").alias("_document")).count().filter("count > 1").select("_document"), "repeated-rows")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    once = kept.join(repeated, "_document", "left_semi").dropDuplicates(["_document"])
    return kept.join(repeated, "_document", "left_anti").unionByName(once).select(*docs.columns)
