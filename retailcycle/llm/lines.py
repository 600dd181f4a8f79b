"""Removal of lines that repeat earlier ones, by an exact set-similarity join."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcycle.llm.storage import release_shuffles, remove, saved
from retailcycle.llm.text import by_bucket, let, may_be_among, words_of

BUCKETS = 1 << 18
#: More different lines than this at one word of their prefixes make a crowd.
CROWD = 200
#: Lines meet at one part of the words of their prefixes after the other, so that only that part of the prefixes is on its way at once.
WORD_PARTS = 4
#: What a line with at least one word holds.
IN_WORD = r"[^\x20\x09-\x0D]"
#: Allowance for rounding in comparisons with the similarity.
EPSILON = 1e-9


def worded_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: its ``text_key``, place ``at`` and ``line``."""
    # The key is taken before the text is split, not once more for each of its lines.
    keyed = docs.select("doc_id", document_key().alias("document"), "text")
    rows = keyed.select("doc_id", "document", F.posexplode_outer(F.split("text", "\n")).alias("number", "line"))
    return rows.filter(F.col("line").rlike(IN_WORD)).select(
        F.xxhash64("line").alias("text_key"), F.struct("doc_id", "document", "number").alias("at"), "line"
    )


def document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def line_words(line: str) -> Column:
    """Words of a line.  Most lines hold no white space but spaces, at which Spark splits without a pattern."""
    other = reduce(or_, (F.contains(F.col(line), F.lit(space)) for space in "\t\v\f\r"))
    return F.when(other, words_of(line)).otherwise(F.array_remove(F.split(line, " "), ""))


def bucket_of(key: Column) -> Column:
    return key.bitwiseAND(BUCKETS - 1).cast("int")


def word_rarity(lines: DataFrame) -> DataFrame:
    """``bucket`` of words and ``value``, the binary logarithm of how often ``lines`` use one of them, in the top 6 bits.

    It ends at 31, so that values stay positive; still commoner words tie.
    """
    words = lines.select(F.explode(line_words("line")).alias("word"))
    counts = words.groupBy(bucket_of(F.xxhash64("word")).alias("bucket")).agg(F.count("*").alias("n"))
    return counts.select("bucket", F.shiftleft(F.least(F.floor(F.log2("n")), F.lit(31)).cast("long"), 58).alias("value"))


def line_tokens(line: str, rarity: Column) -> Column:
    """Distinct words of a line as numbers that sort by rarity: its logarithm, then 58 bits of a hash."""
    # Without nulls, Spark sorts plain numbers instead of objects.
    ranked = lambda key: F.coalesce(F.get(rarity, bucket_of(key)), F.lit(0).cast("long")).bitwiseOR(F.shiftrightunsigned(key, 6))
    return F.sort_array(F.transform(F.array_distinct(F.transform(line_words(line), lambda word: F.xxhash64(word))), ranked))


def parity_bits(tokens: Column) -> Column:
    """Bits in numbers of 64, each telling whether an odd number of tokens fell on it.  Sets differ in at least as many tokens as bits.

    There is at least a bit for every token, up to 4096 bits, and always a power of two of numbers.
    """
    bit = lambda token: F.call_function("shiftleft", F.lit(1).cast("long"), token.bitwiseAND(63).cast("int"))
    numbers = F.least(F.lit(64), F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.size(tokens), F.lit(64)) / 64)))).cast("int")
    parity = lambda some: F.aggregate(some, F.lit(0).cast("long"), lambda bits, token: bits.bitwiseXOR(bit(token)))
    long = let(numbers, lambda size: F.transform(F.sequence(F.lit(0), size - 1), lambda number: parity(
        F.filter(tokens, lambda token: F.shiftright(token, 6).bitwiseAND(size - 1) == number)
    )))
    return F.when(F.size(tokens) <= 64, F.array(parity(tokens))).otherwise(long)


def different_bits(a: Column, b: Column) -> Column:
    """How many parity bits of two sets differ, where one may have twice as many numbers as the other."""
    half = lambda bits, size: F.zip_with(F.slice(bits, 1, size), F.slice(bits, size + 1, size), lambda x, y: x.bitwiseXOR(y))
    even = lambda bits, other: F.when(F.size(bits) > F.size(other), half(bits, F.size(other))).otherwise(bits)
    differing = F.zip_with(even(a, b), even(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differing, F.lit(0), lambda total, n: total + n)


def line_prefixes(lines: DataFrame, similarity: float) -> DataFrame:
    """One row per different line: ``text_key``, its number ``n`` of words, their ``parity``, that folded to 64 ``bits``, and the ``prefix``.

    Two sets with the similarity share a word among the rarest ``n - ceil(similarity * n) + 1`` of each.
    """
    prefix = lambda tokens: F.slice(tokens, 1, F.size(tokens) - F.ceil(F.size(tokens) * similarity - EPSILON).cast("int") + 1)
    sets = lines.select("text_key", "line", by_bucket(word_rarity(lines), BUCKETS).alias("rarity")).select(
        "text_key",
        let(line_tokens("line", F.col("rarity")), lambda t: F.struct(
            F.size(t).alias("n"), parity_bits(t).alias("parity"), prefix(t).alias("prefix")
        )).alias("set"),
    )
    bits = F.aggregate("parity", F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y))
    return sets.dropDuplicates(["text_key"]).select("text_key", "set.*").withColumn("bits", bits)


def sided(rows: DataFrame, side: str) -> DataFrame:
    """``rows`` with ``_side`` after every name but ``token``."""
    return rows.select("token", *(F.col(name).alias(f"{name}_{side}") for name in rows.columns if name != "token"))


def may_be_similar(similarity: float) -> Column:
    """Whether the length, positional and parity filters let a pair pass that shares a word of its prefixes.

    At the first such word, the words that follow must suffice for the overlap that the
    sizes ask for, and the parity bits must not prove more differences than that leaves.
    """
    sizes = F.col("n_a") + F.col("n_b")
    follow = F.least(F.col("n_a") - F.col("position_a"), F.col("n_b") - F.col("position_b"))
    differences = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    return (
        (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * similarity - EPSILON)
        & enough(follow, sizes, similarity)
        & enough((sizes - differences) / 2, sizes, similarity)
    )


def enough(overlap: Column, sizes: Column, similarity: float) -> Column:
    """Whether ``overlap`` gives two sets with the sum ``sizes`` of sizes the Jaccard similarity."""
    return overlap * (1 + similarity) >= sizes * similarity - EPSILON


def without_different(pairs: DataFrame, prefixes: DataFrame, similarity: float) -> DataFrame:
    """``pairs`` of line keys ``a``, ``b`` but for long lines whose whole parity proves too many differences.

    In long lines nearly all of 64 bits are even or odd by chance, so these let every pair pass.
    """
    long = prefixes.filter(F.size("parity") > 1).select("text_key", "n", "parity")
    joined = pairs.join(long.toDF("a", "n_a", "parity_a"), "a", "left").join(long.toDF("b", "n_b", "parity_b"), "b", "left")
    sizes = F.col("n_a") + F.col("n_b")
    possible = enough((sizes - different_bits(F.col("parity_a"), F.col("parity_b"))) / 2, sizes, similarity)
    return joined.filter(F.coalesce(possible, F.lit(True))).select("a", "b")


def verified(pairs: DataFrame, lines: DataFrame, similarity: float, used: list[DataFrame]) -> DataFrame:
    """Those ``pairs`` of line keys ``a``, ``b`` whose word sets have the Jaccard similarity.

    The tables ``used`` before are removed, and replaced by those that this step leaves.
    """
    keys = saved(pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct(), "line-keys")
    remove(*used)
    # Only lines in some pair are shuffled to be verified, and as text, which takes less room than its words' hashes.
    wanted = lines.select("text_key", "line").filter(may_be_among("text_key", keys)).join(keys, "text_key", "left_semi")
    texts = saved(wanted.dropDuplicates(["text_key"]), "line-texts")
    joined = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    words = lambda line: F.array_distinct(F.transform(line_words(line), lambda word: F.xxhash64(word)))
    similar = let(F.struct(words("line_a").alias("a"), words("line_b").alias("b")), lambda w: enough(
        F.size(F.array_intersect(w["a"], w["b"])), F.size(w["a"]) + F.size(w["b"]), similarity
    ))
    found = saved(joined.filter(similar).select("a", "b"), "verified-lines")
    used[:] = [pairs, keys, texts]
    return found


def crowd_matches(rows: DataFrame, firsts: DataFrame, lines: DataFrame, similarity: float, used: list[DataFrame]) -> DataFrame:
    """Pairs of a line ``a`` and a similar, earlier line ``b``, the first one at some crowded word of their prefixes."""
    # The top bits of a token tell how common its word is; rare words cannot be crowded.
    common = rows.filter(F.shiftright("token", 58) >= CROWD.bit_length() - 1).select("token")
    # Written first, so that Spark sees that it is small before it shuffles all prefixes for the join.
    crowded = saved(common.groupBy("token").count().filter(F.col("count") > CROWD).select("token"), "crowded-words")
    crowds = saved(rows.join(crowded, "token"), "crowds")
    leader = F.min_by(F.struct("text_key", "n", "bits", "position"), "first").alias("leader")
    leaders = crowds.join(firsts, "text_key").groupBy("token").agg(leader).select("token", "leader.*")
    pairs = (
        sided(crowds, "a").join(sided(leaders, "b"), "token")
        .filter(F.col("text_key_a") != F.col("text_key_b"))
        .filter(may_be_similar(similarity))
        .select(F.col("text_key_a").alias("a"), F.col("text_key_b").alias("b"))
        .distinct()
    )
    candidates = saved(pairs, "crowd-candidates")
    used += [crowded, crowds]
    return verified(candidates, lines, similarity, used)


def similar_lines(lines: DataFrame, firsts: DataFrame, similarity: float, used: list[DataFrame]) -> DataFrame:
    """Pairs ``a``, ``b`` of keys of similar lines, enough to find every line that resembles an earlier one.

    In a crowd of near copies, most lines resemble its first one.  They are settled by that
    pair alone, and two settled lines are not compared.  Any other line meets all lines
    that share a word of its prefix.
    """
    prefixes = saved(line_prefixes(lines, similarity), "line-prefixes")
    release_shuffles(lines.sparkSession)
    rows = prefixes.select("text_key", "n", "bits", F.posexplode("prefix").alias("position", "token"))
    # Of two lines at a crowded word, the leader is the earlier one, so the other needs no further match.
    matches = crowd_matches(rows, firsts, lines, similarity, used)
    settled = matches.select(F.col("a").alias("text_key")).distinct().withColumn("settled", F.lit(True))
    flagged = prefixes.join(settled, "text_key", "left").select(
        "text_key", "n", "bits", F.coalesce("settled", F.lit(False)).alias("settled"), F.posexplode("prefix").alias("position", "token")
    )
    parts = []
    for part in range(WORD_PARTS):
        some = flagged.filter(F.pmod("token", F.lit(WORD_PARTS)) == part)
        pairs = (
            sided(some, "a").join(sided(some, "b"), "token")
            .filter("text_key_a < text_key_b and not (settled_a and settled_b)")
            .filter(may_be_similar(similarity))
            .select(F.col("text_key_a").alias("a"), F.col("text_key_b").alias("b"))
            .distinct()
        )
        parts.append(saved(pairs, "line-pairs"))
        release_shuffles(lines.sparkSession)
    met = reduce(DataFrame.unionByName, parts)
    candidates = saved(without_different(met.distinct(), prefixes, similarity), "line-candidates")
    used += [prefixes, met]
    return matches.unionByName(verified(candidates, lines, similarity, used))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the lines that resemble an earlier line, and ``n_removed_lines``.

    A line goes if any line before it, by ``doc_id`` and place in the text, has a word set
    with at least this Jaccard ``similarity``; whether that line stays itself plays no part.
    Lines without a word always stay, and so does every document: one that
    loses all lines keeps an empty text, a null text stays null.  Rows without ``doc_id``
    come first.  Rows that repeat an id and text count as one document, so they do not
    take lines from each other.  An input column named ``n_removed_lines`` is replaced.

    Only line keys and places are compared across documents; texts that lose lines move
    once, to meet the list of those lines.
    """
    docs = docs.drop("n_removed_lines")
    lines = worded_lines(docs)
    places = saved(lines.select("text_key", "at"), "line-places")
    firsts = saved(places.groupBy("text_key").agg(F.min("at").alias("first")), "line-firsts")
    used: list[DataFrame] = []
    pairs = similar_lines(lines, firsts, similarity, used)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(firsts, F.col("b") == F.col("text_key")).groupBy("a").agg(F.min("first").alias("near"))
    earliest = firsts.join(near, F.col("text_key") == F.col("a"), "left").select("text_key", F.least("first", "near").alias("earliest"))
    gone = saved(
        places.join(earliest, "text_key")
        .filter(F.col("at") > F.col("earliest"))
        .groupBy(F.col("at.document").alias("_document"))
        .agg(F.collect_set("at.number").alias("_gone")),
        "repeated-lines",
    )
    remove(places, firsts, pairs, *used)
    kept = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone")), lambda number: lines[number]
    ), "\n"))
    keyed = docs.withColumn("_document", document_key())
    # Texts that lose no line stay where they are.
    may_lose = may_be_among("_document", gone)
    whole = keyed.filter(~may_lose).withColumn("n_removed_lines", F.lit(0)).drop("_document")
    return keyed.filter(may_lose).join(gone, "_document", "left").withColumns({
        "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept),
        "n_removed_lines": F.coalesce(F.size("_gone"), F.lit(0)),
    }).drop("_document", "_gone").unionByName(whole)
