"""From raw documents to packed training sequences, one written table per stage.

Each stage takes ``(spark, docs, data folder)`` and works on all that the stage before
kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcycle.llm import runs
from retailcycle.llm.lines import drop_repeated_lines
from retailcycle.llm.mixing import mix_to_targets
from retailcycle.llm.packing import pack_sequences
from retailcycle.llm.quality import judge_quality
from retailcycle.llm.simhash import drop_near_copies
from retailcycle.llm.storage import saved


def reject_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = judge_quality(docs, runs.trusted_documents(spark, folder))
    # A plain filter would work out every score a second time.
    row = F.struct(*docs.columns, "kept")
    return judged.select(F.inline(F.filter(F.array(row), lambda judged_row: judged_row["kept"]))).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that resemble an earlier line; ``n_chars`` follows the text."""
    cleaned = drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return drop_near_copies(docs, words=3, max_bits=2, seed=42)


def mix_kinds(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of kinds takes it, one row for each time."""
    mixed = mix_to_targets(docs, runs.kinds(spark, folder), runs.KIND_WEIGHTS).filter("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.expr("sequence(1L, copies)"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1024 tokens, one row per piece of a document with its ids."""
    return pack_sequences(docs, runs.ranks_path())


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line dedup", remove_repeated_lines),
    ("near copies", remove_near_copies),
    ("mixing", mix_kinds),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next stage."""
    docs = runs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
