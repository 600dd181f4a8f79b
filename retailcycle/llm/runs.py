"""The corpus operators applied to a data folder, with production parameters.

Each function takes ``(spark, data folder)`` and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcycle.llm.lines import drop_repeated_lines
from retailcycle.llm.manifest import folded, merkle_manifest, record_digest, witness_digest
from retailcycle.llm.mixing import mix_to_targets
from retailcycle.llm.neighbours import near_duplicate_vectors
from retailcycle.llm.ngrams import score_texts
from retailcycle.llm.packing import pack_sequences
from retailcycle.llm.passages import drop_repeated_passages
from retailcycle.llm.phrases import mine_phrases
from retailcycle.llm.quality import judge_quality
from retailcycle.llm.sharding import shard_of, text_bytes, write_shuffled_shards
from retailcycle.llm.simhash import simhash_duplicates
from retailcycle.llm.storage import new_folder
from retailcycle.llm.text import words_of
from retailcycle.llm.token_trees import personal_data_edits, with_edited_text, with_token_tree
from retailcycle.llm.urls import Rule

SHARDS = 40


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as randomly ordered shards; where each went, and where one more shard would put it."""
    shards = write_shuffled_shards(table(spark, folder, "documents"), new_folder(spark, "shards"), SHARDS)
    return shards.select(
        "doc_id",
        text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash_duplicates(table(spark, folder, "documents"), words=3, max_bits=2, seed=42)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens; one row per piece with a checksum of its ids."""
    pieces = pack_sequences(table(spark, folder, "documents"), ranks_path())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, likelihood score and verdict of every document, trusted text being what is labelled good."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(docs, trusted_documents(spark, folder)).drop("text")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled good and not toxic."""
    return table(spark, folder, "labels").filter("quality = 1 and toxic = 0")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that resemble an earlier line of the corpus."""
    return drop_repeated_lines(table(spark, folder, "documents"))


#: Kinds of documents and the share of tokens that a training mix should give them.
KIND_WEIGHTS = {"good": 0.95, "poor": 0.03, "toxic": 0.02}


def kinds(spark: SparkSession, folder: str) -> DataFrame:
    """The kind of every labelled document: toxic, or else good or poor."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("poor")
    return table(spark, folder, "labels").select("doc_id", kind.alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good, poor or toxic, and how often a mix of the wanted kinds takes it."""
    mixed = mix_to_targets(table(spark, folder, "documents"), kinds(spark, folder), KIND_WEIGHTS)
    return mixed.select("doc_id", "n_tokens", "posterior", "rate", "copies")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of those whose ``doc_id`` has no checksum that leaves 2 by division by 7."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out")))


def edited_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document before and after personal data is masked, the second count by re-encoding edits only."""
    docs = with_token_tree(table(spark, folder, "documents").select("doc_id", "text"), ranks_path())
    edits = docs.withColumn("tokens_before", F.col("n_tokens")).withColumn("edits", personal_data_edits("text"))
    return with_edited_text(edits, ranks_path()).select(
        "doc_id", "tokens_before", F.size("edits").alias("n_edits"), F.col("n_tokens").alias("tokens_after"), "encoded_chars"
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings that share a label."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, and whether each still fits it after half of them lost their line breaks."""
    docs = table(spark, folder, "documents")
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "source", record_digest([*fields, "text"]).alias("leaf"), record_digest([*fields, damaged]).alias("found"))
    manifest = merkle_manifest(leaves)
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", witness_digest("witness").alias("proof_sha256"), folded("found", "witness").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in runs of 20 that occur earlier, and a digest of the other words."""
    cleaned = drop_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words_of("text"), " "), 256).alias("kept_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together the most."""
    return mine_phrases(table(spark, folder, "documents"))


URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
