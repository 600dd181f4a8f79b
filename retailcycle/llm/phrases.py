"""Collocations: phrases whose words occur together more often than apart, from truncated suffix trees.

Suffixes are dealt to groups by the words they start with.  Each group fits in the memory
of one task, which builds the subtrees of its prefixes on its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcycle.llm.ngrams import mixed
from retailcycle.llm.storage import saved

#: What ends a piece of text that phrases do not cross.
BREAKS = b".,;:!?\n\v\f\r"
#: A byte that UTF-8 never holds stands for a break.
BREAK = b"\xff"
AT_BREAKS = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
#: Bits of the tables that tell which words and pairs may be frequent.
FILTER_BITS = 1 << 27
#: Bits in one value of Spark's bitmap functions.
BITMAP_BITS = 1 << 15


class LanguageKeys(dict):
    """64-bit keys of the words of one language; a word is hashed once while it is remembered.  A break has key 0."""

    remembered = 400_000

    def __init__(self, lang: str) -> None:
        self.prefix = lang.encode() + b" "
        self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.remembered:
            self.clear()
            self[BREAK] = 0
        self[word] = key = xxhash.xxh64_intdigest(self.prefix + word)
        return key


def tokens(text: str | None) -> list[bytes]:
    """Words of a text, with A-Z in lower case, and a break wherever a piece ends."""
    return (text or "").encode().lower().translate(AT_BREAKS).replace(BREAK, b" \xff ").split()


def word_counts(texts: DataFrame) -> DataFrame:
    """``key``, ``lang``, ``word`` and count ``n`` of all words of ``texts`` (``lang``, ``text``)."""

    def table(counts: dict[str, Counter]) -> pa.RecordBatch:
        rows = [
            (xxhash.xxh64_intdigest(lang.encode() + b" " + word), lang, word.decode(), n)
            for lang, words in counts.items() for word, n in words.items() if word != BREAK
        ]
        keys, *columns = zip(*rows) if rows else [()] * 4
        types = (pa.string(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(keys, np.uint64).view(np.int64)), *map(pa.array, columns, types)], ["key", "lang", "word", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                counts.setdefault(lang, Counter()).update(tokens(text.as_py()))
            if sum(map(len, counts.values())) > 500_000:
                yield table(counts)
                counts = {}
        yield table(counts)

    found = texts.mapInArrow(count, "key long, lang string, word string, n long")
    return found.groupBy("key").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n"))


def bit_table(keys: DataFrame) -> np.ndarray:
    """A table of ``FILTER_BITS`` bits with those of all ``key`` set; other keys may share them.

    Its size is fixed, so it can go to every task: more keys make it less selective, never wrong.
    """
    bit = F.pmod("key", F.lit(FILTER_BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for part, bits in parts.toLocalIterator():
        table[part - 1] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = keys & np.uint64(FILTER_BITS - 1)
    return (table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def token_keys(batches: Iterator[pa.RecordBatch], at_once: int = 1 << 20) -> Iterator[np.ndarray]:
    """Keys of the tokens of many texts in one array, with a break after every text."""
    known: dict[str, LanguageKeys] = {}
    blocks, size = [], 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            keys = known.setdefault(lang, LanguageKeys(lang))
            words = [*tokens(text.as_py()), BREAK]
            blocks.append(np.fromiter(map(keys.__getitem__, words), np.uint64, len(words)))
            size += len(words)
            if size >= at_once:
                yield np.concatenate(blocks)
                blocks, size = [], 0
    if blocks:
        yield np.concatenate(blocks)


def pair_keys(keys: np.ndarray) -> np.ndarray:
    """Key of each token with the next one."""
    return mixed(mixed(keys[:-1]) + keys[1:])


def prefix_counts(texts: DataFrame, frequent_words: np.ndarray) -> DataFrame:
    """``key`` and count ``n`` of pairs of neighbouring words that may both be frequent."""
    words = texts.sparkSession.sparkContext.broadcast(frequent_words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in token_keys(batches):
            live = (keys != 0) & may_hold(words.value, keys)
            found, n = np.unique(pair_keys(keys)[live[:-1] & live[1:]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def grouped_suffixes(texts: DataFrame, prefixes: DataFrame, most_words: int, budget: int) -> tuple[DataFrame, int]:
    """Suffixes of ``most_words`` words that start with one of ``prefixes``, counted, with the ``group`` of their prefix.

    A suffix ends early where a break or a rare pair follows, as no frequent phrase goes on
    there.  There are as many groups as it takes to hold about ``budget`` suffixes in each.
    Suffixes of a prefix that has more than that are dealt over groups of their own, from
    the returned number on.
    """
    pairs = texts.sparkSession.sparkContext.broadcast(bit_table(prefixes))
    heavy = prefixes.filter(F.col("n") > budget)
    sizes = prefixes.agg(F.sum("n"), F.sum(F.when(F.col("n") > budget, F.col("n")))).first()
    groups, own_groups = (-(-(size or 1) // budget) for size in sizes)
    # At most one in ``budget`` suffixes has a prefix of its own here.
    heavy_keys = np.sort(np.array([row.key for row in heavy.select("key").toLocalIterator()], np.int64).view(np.uint64))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in token_keys(batches):
            pair = pair_keys(keys)
            frequent = (keys[:-1] != 0) & (keys[1:] != 0) & may_hold(pairs.value, pair)
            starts = np.flatnonzero(frequent)
            suffixes = np.zeros((most_words, len(starts)), np.uint64)
            suffixes[0], suffixes[1] = keys[starts], keys[starts + 1]
            going, whole = np.ones(len(starts), bool), pair[starts]
            for depth in range(2, most_words):
                at = (starts + depth - 1).clip(max=len(frequent) - 1)
                going &= frequent[at] & (starts + depth < len(keys))
                suffixes[depth][going] = keys[at[going] + 1]
                whole = mixed(whole + suffixes[depth])
            _, first, n = np.unique(whole, return_index=True, return_counts=True)
            prefix, group = pair[starts[first]], np.zeros(len(first), np.int64)
            group[:] = prefix % np.uint64(groups)
            own = np.isin(prefix, heavy_keys)
            group[own] = groups + (whole[first[own]] % np.uint64(own_groups)).astype(np.int64)
            words = [pa.array(column[first].view(np.int64)) for column in suffixes]
            yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(n, pa.int64()), *words], ["group", "n", *word_names(most_words)])

    columns = ", ".join(f"{name} long" for name in word_names(most_words))
    return texts.mapInArrow(cut, f"group long, n long, {columns}"), groups


def word_names(number: int) -> list[str]:
    return [f"word_{at}" for at in range(number)]


def subtree_counts(suffixes: DataFrame, whole_groups: int, most_words: int, least: int) -> DataFrame:
    """``words`` (keys) and count ``n`` of all nodes from the second level on that ``least`` suffixes or more lie below.

    In a group, suffixes are sorted, so the leaves below a node are neighbours and their
    total is its count.  Prefixes dealt over several groups get their counts added up.
    """

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        columns = np.stack([rows[name].to_numpy() for name in word_names(most_words)])
        order = np.lexsort(columns[::-1])
        columns, leaves = columns[:, order], rows["n"].to_numpy()[order]
        new = np.zeros(len(leaves), bool)
        new[0] = True
        new[1:] |= columns[0, 1:] != columns[0, :-1]
        words, counts = [], []
        for depth in range(2, most_words + 1):
            new[1:] |= columns[depth - 1, 1:] != columns[depth - 1, :-1]
            nodes = np.flatnonzero(new)
            n = np.add.reduceat(leaves, nodes)
            kept = (columns[depth - 1, nodes] != 0) & ((n >= least) | (key[0].as_py() >= whole_groups))
            words += columns[:depth, nodes[kept]].T.tolist()
            counts.append(n[kept])
        return pa.table({"words": pa.array(words, pa.list_(pa.int64())), "n": np.concatenate(counts)})

    nodes = suffixes.groupBy("group").applyInArrow(build, "words array<long>, n long")
    return nodes.groupBy("words").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def parts_of(words: str = "words") -> Column:
    """All runs of two words or more that are shorter than ``words``."""
    size = F.size(words)
    return F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda start: F.slice(words, start, length)),
    ))


def without_absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """``phrases`` that no longer phrase holds in at least this many per cent of their occurrences."""
    longer = phrases.filter(F.size("words") > 2).select(F.explode(parts_of()).alias("words"), F.col("n").alias("held"))
    most = longer.groupBy("words").agg(F.max("held").alias("held"))
    absorbed = F.coalesce(100 * F.col("held") >= percent * F.col("n"), F.lit(False))
    return phrases.join(most, "words", "left").filter(~absorbed).drop("held")


def weakest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``score``, ``l`` and ``r`` of the cut that binds their two parts the least; ``total`` is the number of all words."""
    exact = lambda name: F.col(name).cast("decimal(17,0)")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, F.size("words")).alias("right")
    )
    known = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    score = F.call_function("div", exact("n") * exact("total") * F.lit(1000), exact("l") * exact("r"))
    cut = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return known.groupBy("words", "lang", "n", "total").agg(cut).select("words", "lang", "n", "total", "cut.score", "cut.l", "cut.r")


def mine_phrases(
    docs: DataFrame, least: int = 100, most_words: int = 5, top: int = 2000, absorbed_percent: int = 100, budget: int = 1 << 19
) -> DataFrame:
    """The ``top`` phrases of every ``lang`` by how much more often their parts meet than chance would have it.

    Candidates are all runs of 2 to ``most_words`` words that occur ``least`` times or more.
    For each cut in two parts that occur ``l`` and ``r`` times, ``score`` is 1000 times the
    phrase's count ``a`` times the number ``n`` of all words of the language, over ``l * r``,
    rounded down; the lowest one counts.  A phrase goes if ``absorbed_percent`` of its
    occurrences or more lie in one longer candidate.  Phrases stay within the pieces between
    punctuation marks and line breaks, and A-Z count as a-z.

    A null ``lang`` is ``und``; null texts are empty; repeated rows count each.  Other columns
    are ignored.  ``budget`` is how many suffixes one task holds.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = saved(word_counts(texts), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = saved(words.filter(F.col("n") >= least), "frequent-words")
    pairs = saved(prefix_counts(texts, bit_table(frequent)).filter(F.col("n") >= least), "prefixes")
    suffixes, whole_groups = grouped_suffixes(texts, pairs, most_words, budget)
    phrases = saved(subtree_counts(suffixes, whole_groups, most_words, least), "phrases")
    counts = phrases.unionByName(frequent.select(F.array("key").alias("words"), "n"))

    kept = without_absorbed(phrases, absorbed_percent)
    spelled = (
        kept.select("words", F.posexplode("words").alias("at", "key"))
        .join(frequent.select("key", "lang", "word"), "key")
        .groupBy("words")
        .agg(F.first("lang").alias("lang"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    )
    named = saved(kept.join(spelled, "words").join(totals, "lang"), "spelled-phrases")
    scored = weakest_cuts(named.drop("phrase"), counts).join(named.select("words", "phrase"), "words")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
