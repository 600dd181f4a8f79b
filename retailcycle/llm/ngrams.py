"""Scores from a bigram language model whose counts lie in a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StructField, StructType

from retailcycle.llm.storage import saved

#: Key of the end of a text, which is also what precedes its first word.
END = np.uint64(0x9E3779B97F4A7C14)
#: Counts are kept as levels, each this many times the last.
LEVEL_BASE = 1.5
PROBES = 3
BITS_PER_ENTRY = 8
#: Keys of one segment of the filter, which one task builds.
SEGMENT_ENTRIES = 1 << 20


class WordKeys(dict):
    """64-bit keys of words, with the last bit free; a word is hashed once while it is remembered."""

    remembered = 400_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.remembered:
            self.clear()
        self[word] = key = xxhash.xxh64_intdigest(word) & ~1
        return key


def mixed(keys: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys so that all bits depend on all."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys = (keys ^ (keys >> np.uint64(shift))) * np.uint64(factor)
    return keys ^ (keys >> np.uint64(31))


def tokenized(
    batches: Iterator[pa.RecordBatch], tokens_at_once: int = 1 << 19
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in blocks of bounded size, with the keys of all tokens of their ``text`` and how many each row has.

    A-Z are lower-cased, words end at ASCII white space, and each text ends with one more token.
    """
    known = WordKeys()
    for batch in batches:
        keys, lengths, size, first = [], [], 0, 0
        for row, text in enumerate(batch.column("text")):
            words = (text.as_py() or "").encode().lower().split()
            keys += [np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), np.array([END])]
            lengths.append(len(words) + 1)
            size += len(words) + 1
            if size >= tokens_at_once or row + 1 == len(batch):
                yield batch.slice(first, row + 1 - first), np.concatenate(keys), np.array(lengths)
                keys, lengths, size, first = [], [], 0, row + 1


def pair_keys(keys: np.ndarray) -> np.ndarray:
    """Odd keys of each token after the one before it; the first follows an end."""
    return mixed(keys ^ mixed(np.concatenate(([END], keys[:-1])))) | np.uint64(1)


def ngram_counts(texts: DataFrame) -> DataFrame:
    """``key`` and count ``n`` of all single tokens (even keys) and pairs of neighbours (odd keys) of ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, _ in tokenized(batches, 1 << 21):
            found, n = np.unique(np.concatenate((keys, pair_keys(keys))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["key", "n"])

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def least_count(counts: DataFrame, most: int) -> int:
    """The least power of two such that at most ``most`` rows have a count ``n`` of that size or more."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).cast("int").alias("level")).count().collect())
    level = max(sizes, default=-1) + 1
    while level and sum(size for at, size in sizes.items() if at >= level - 1) <= most:
        level -= 1
    return 1 << level


class CountFilter:
    """Bloom filter in segments, one row of bytes each.  It holds a key once for every level up to that of its count.

    ``segments`` may be a part of ``number`` segments, from ``first`` on; keys of others are not found.
    """

    most_levels = 108
    #: The count that each level stands for.
    level_counts = np.array([0, 1, *(LEVEL_BASE ** (level - 0.5) for level in range(2, most_levels + 1))])

    def __init__(self, segments: np.ndarray, first: int = 0, number: int | None = None) -> None:
        self.segments, self.first, self.number = segments, first, number or len(segments)

    @staticmethod
    def levels(counts: np.ndarray) -> np.ndarray:
        return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9)

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Byte and bit of each probe for ``keys`` at ``level`` in a segment of ``size`` bytes."""
        for probe in range(PROBES):
            found = mixed(keys + np.uint64((level * PROBES + probe) * 0x632BE59BD9B4E019 % (1 << 64)))
            yield ((found >> np.uint64(3)) % np.uint64(size)).astype(np.int64), (found & np.uint64(7)).astype(np.uint8)

    @classmethod
    def segment(cls, keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
        """The bytes of a segment that holds ``keys``."""
        held, levels, level = np.zeros(8 * size, bool), cls.levels(counts), 1
        while len(keys):
            for byte, bit in cls.places(keys, level, size):
                held[8 * byte + bit] = True
            level += 1
            keys, levels = keys[levels >= level], levels[levels >= level]
        return np.packbits(held, bitorder="little")

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimated counts."""
        return self.level_counts[self.found_levels(keys)]

    def found_levels(self, keys: np.ndarray) -> np.ndarray:
        """Highest level of each key: they are probed at one level after the other until the filter lacks them."""
        size, at = self.segments.shape[1], segment_of(keys, self.number).astype(np.int64) - self.first
        held, start = self.segments.reshape(-1), at * size
        found, left = np.zeros(len(keys), np.uint8), np.flatnonzero((at >= 0) & (at < len(self.segments)))
        for level in range(1, self.most_levels + 1):
            within = np.ones(len(left), bool)
            for byte, bit in self.places(keys[left], level, size):
                within &= (held[start[left] + byte] >> bit & 1).astype(bool)
            left = left[within]
            if not len(left):
                break
            found[left] = level
        return found


def segment_of(keys: np.ndarray, number: int) -> np.ndarray:
    return (keys >> np.uint64(40)) % np.uint64(number)


def build_filter(counts: DataFrame, most_bytes: int, first: int = 0) -> CountFilter:
    """The filter of ``counts``, or as many of its segments from ``first`` on as fit in ``most_bytes``, but at least one.

    Each segment is built by one task.  Their number grows with the counts, their size does not.
    """
    entries = F.floor(F.log("n") / F.log(F.lit(LEVEL_BASE))) + 1
    total = counts.agg(F.sum(entries)).first()[0] or 1
    number = -(-total // SEGMENT_ENTRIES)
    size = -(-total * BITS_PER_ENTRY // (8 * number))
    end = min(number, first + max(1, most_bytes // size))

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        held = CountFilter.segment(rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy(), size)
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int64()), "held": pa.array([held.tobytes()], pa.binary())})

    placed = counts.withColumn("segment", F.shiftrightunsigned("key", 40) % number)
    wanted = placed.filter((F.col("segment") >= first) & (F.col("segment") < end))
    segments = np.zeros((end - first, size), np.uint8)
    for row in wanted.groupBy("segment").applyInArrow(build, "segment long, held binary").toLocalIterator():
        segments[row.segment - first] = np.frombuffer(row.held, np.uint8)
    return CountFilter(segments, first, number)


def token_levels(held: CountFilter, rows: pa.RecordBatch, keys: np.ndarray) -> np.ndarray:
    """Levels of each token and of its pair with the one before, from ``held`` or the ``levels`` that ``rows`` bring along."""
    kinds, which = np.unique(keys, return_inverse=True)
    levels = np.stack((held.found_levels(kinds)[which], held.found_levels(pair_keys(keys))), axis=1)
    if "levels" in rows.schema.names:
        levels = np.maximum(levels, np.frombuffer(b"".join(rows.column("levels").to_pylist()), np.uint8).reshape(-1, 2))
    return levels


def with_levels(docs: DataFrame, ngrams: Broadcast) -> DataFrame:
    """``docs`` with the ``levels`` of their tokens and pairs as far as a part of the filter has them."""
    names = [name for name in docs.columns if name != "levels"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = CountFilter(*ngrams.value)
        for rows, keys, lengths in tokenized(batches):
            ends = np.concatenate(([0], 2 * lengths.cumsum())).astype(np.int32)
            buffers = [None, pa.py_buffer(ends), pa.py_buffer(token_levels(held, rows, keys).tobytes())]
            levels = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
            yield pa.RecordBatch.from_arrays([*(rows.column(name) for name in names), levels], [*names, "levels"])

    return docs.mapInArrow(probe, StructType([*(docs.schema[name] for name in names), StructField("levels", BinaryType())]))


def score_texts(
    docs: DataFrame, prior: float = 1024.0, most_bytes: int = 1 << 28, common_words: int = 1 << 20
) -> DataFrame:
    """Scores for every row of ``docs`` (``doc_id``, ``text``, ``held_out``), learned from the rows not held out.

    ``score`` is the log10 probability of the text.  A token's probability is the count of
    its pair with the token before it, smoothed by ``prior`` times the token's own add-one
    probability, over the count of the token before plus ``prior``.  All these counts are
    estimates read from the Bloom filter.  It holds every token and every pair.  At most
    ``most_bytes`` of it are sent to all tasks at once; a larger filter is sent in parts, and
    the texts are read once for each.

    ``base_score`` is the exact add-one unigram score, with ``n_tokens``, ``n_known`` (tokens
    seen in training) and ``train_tokens``.  Exact counts of at most ``common_words`` words are
    sent to all tasks; the rest of the tokens meet their counts in a join.

    Null texts are empty: one token, the end.  Null ``held_out`` counts as not held out.
    Repeated rows are scored each; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    word = F.col("key").bitwiseAND(1) == 0
    counts = saved(ngram_counts(docs.filter("not held_out")), "ngram-counts")
    words = counts.filter(word)
    n, v = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    part, probed = build_filter(counts, most_bytes), docs
    while True:
        ngrams = spark.sparkContext.broadcast((part.segments, part.first, part.number))
        following = part.first + len(part.segments)
        if following == part.number:
            break
        probed = saved(with_levels(probed, ngrams), "levels")
        ngrams.destroy()
        part = build_filter(counts, most_bytes, following)
    common = words.filter(F.col("n") >= least_count(words, common_words)).orderBy("key").toArrow()
    exact = spark.sparkContext.broadcast([common[c].to_numpy() for c in ("key", "n")])

    schema = StructType([
        docs.schema["doc_id"],
        StructField("held_out", BooleanType()),
        *(StructField(name, LongType()) for name in ("row", "n_tokens", "n_common")),
        *(StructField(name, DoubleType()) for name in ("common_score", "score")),
        StructField("rare", ArrayType(LongType())),
    ])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, (common_keys, common_counts), row = CountFilter(*ngrams.value), exact.value, TaskContext.get().partitionId() << 40
        for rows, keys, lengths in tokenized(batches):
            kinds, which = np.unique(keys, return_inverse=True)
            single, pairs = CountFilter.level_counts[token_levels(held, rows, keys)].T
            # The last token is an end, which is also what precedes the first.
            before = np.roll(single, 1)
            pairs = np.minimum(pairs, before)
            chance = (pairs + prior * (single + 1) / (n + v + 1)) / (before + prior)

            at = np.searchsorted(common_keys, kinds.view(np.int64)).clip(max=max(0, len(common_keys) - 1))
            is_common = common_keys[at] == kinds.view(np.int64) if len(common_keys) else np.zeros(len(kinds), bool)
            known = np.where(is_common, common_counts[at] if len(common_keys) else 0, 0)[which]
            starts = np.concatenate(([0], lengths.cumsum()[:-1]))
            per_row = lambda values: np.add.reduceat(values, starts)
            rare = per_row((known == 0).astype(np.int64))
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"),
                rows.column("held_out"),
                pa.array(np.arange(row, row + len(lengths))),
                pa.array(lengths.astype(np.int64)),
                pa.array(lengths - rare),
                pa.array(per_row(np.where(known > 0, np.log10((known + 1) / (n + v + 1)), 0.0))),
                pa.array(per_row(np.log10(chance))),
                pa.ListArray.from_arrays(np.concatenate(([0], rare.cumsum())).astype(np.int32), pa.array(keys[known == 0].view(np.int64))),
            ], schema.names)
            row += len(lengths)

    scored = saved(probed.mapInArrow(score, schema), "scores")
    rest = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(words, "key", "left")
        .groupBy("row")
        .agg(F.count("n").alias("n_rare"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(n + v + 1)))).alias("rare_score"))
    )
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score",
    )
