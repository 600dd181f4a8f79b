"""Quality rules: plain counts on every text and a likelihood ratio against trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcycle.functions.scalars import with_scalars
from retailcycle.llm.text import by_bucket, let, words_of

SYMBOLS = r"[#*$%&|<>]"
#: Runs of letters and digits, and runs of everything else but white space.
UNITS = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"

#: Numbers of 64 bits that tell which documents may be trusted.
FILTER_WORDS = 1 << 16

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def n_repeated_words(words: Column, window: int = 8) -> Column:
    """How many words lie in runs of ``window`` words, a power of two, that the text holds twice or more, the first one included.

    Runs are compared by 64-bit hashes.  Only texts with a repeated run pay for the sort
    that finds where the runs are.
    """

    def covered(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(
            let(F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at")))), words_in)
        )

    def words_in(ordered: Column) -> Column:
        same = lambda run, at: (run["run"] == F.get(ordered, at - 1)["run"]) | (run["run"] == F.get(ordered, at + 1)["run"])
        starts = F.sort_array(F.transform(F.filter(ordered, same), lambda run: run["at"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda start, i: F.least(F.get(s, i + 1) - start, F.lit(window))), F.lit(0), lambda a, b: a + b
        ))

    def hashed_runs(hashes: Column, length: int) -> Column:
        """Hashes of the runs of ``window`` words, doubling the length of runs until it is reached."""
        if length == window:
            return F.slice(hashes, 1, F.greatest(F.size(hashes) - window + 1, F.lit(0)))
        return let(
            F.transform(hashes, lambda run, at: F.xxhash64(run, F.get(hashes, at + length))), lambda h: hashed_runs(h, 2 * length)
        )

    return let(let(F.transform(words, lambda word: F.xxhash64(word)), lambda h: hashed_runs(h, 1)), covered)


def text_counts(text: Column | str = "text") -> Column:
    """What the plain rules look at, as a struct; null texts count as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line) and ``n_repeat_words``.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\f\r"))) > 0)
    repeated_lines = let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"),
        n_repeated_words(words).cast("long").alias("n_repeat_words"),
    ))


def ngram_buckets(text: Column | str, buckets: int) -> Column:
    """Hash buckets of all units of a text and of each unit with the next one, or with the end.

    Pairs of equal units share one bucket, so that stuttering text looks alike whatever it repeats.
    """
    bucket = lambda key: F.pmod(key, F.lit(buckets)).cast("int")
    pair = lambda unit, following: F.when(unit == following, 0).otherwise(F.xxhash64(unit, following))
    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNITS), F.lit(0))
    return let(F.transform(units, lambda unit: F.xxhash64(unit)), lambda keys: F.concat(
        F.transform(keys, bucket), F.transform(keys, lambda key, at: bucket(pair(key, F.get(keys, at + 1))))
    ))


def parted_by_key(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be among those of ``keys``, and rows whose key is surely not.

    Each of ``keys`` sets one of ``FILTER_WORDS`` * 64 bits, whose size stays the same however
    many there are.  Rows that share their bit with another key are among the first.
    """
    hashed = F.xxhash64(key)
    word = (F.shiftrightunsigned(hashed, 6) % FILTER_WORDS).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(63).cast("int"))
    words = keys.groupBy(word.alias("bucket")).agg(F.bit_or(bit).alias("value"))
    flagged = rows.withColumn("_words", by_bucket(words, FILTER_WORDS))
    held = F.coalesce(F.get("_words", word).bitwiseAND(bit) != 0, F.lit(False))
    return flagged.filter(held).drop("_words"), flagged.filter(~held).drop("_words")


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> DataFrame:
    """One row with ``log_ratios``: per bucket, the log of its share in trusted text over its share in all text.

    Every text of ``docs`` is counted, and on the trusted side every one whose ``doc_id`` is
    in ``trusted``.  Shares of trusted text are smoothed towards those of all text by as
    many n-grams as there are buckets, so a bucket never seen counts as neutral.

    Only texts that may be trusted are shuffled to meet the list of trusted ones.
    """
    ids = trusted.select("doc_id").distinct()
    candidates, others = parted_by_key(docs, "doc_id", ids)
    # The same join at every size: the number of trusted texts grows with the others.
    flagged = candidates.join(ids.withColumn("_trusted", F.lit(1)).hint("merge"), "doc_id", "left")
    counts = (
        flagged.select("text", F.coalesce("_trusted", F.lit(0)).alias("t"))
        .unionByName(others.select("text", F.lit(0).alias("t")))
        .select("t", F.explode_outer(ngram_buckets("text", buckets)).alias("b"))
        .groupBy("b")
        .agg(F.count("b").alias("n"), F.sum("t").alias("n_trusted"))
    )
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("b")).join(counts, "b", "left")
    table = every.agg(
        F.sort_array(F.collect_list(F.struct("b", "n", "n_trusted"))).alias("counts"),
        F.sum("n").alias("total"),
        F.sum("n_trusted").alias("trusted"),
    )

    def ratio(count: Column) -> Column:
        share = count["n"] / F.col("total")
        return F.coalesce(F.log((count["n_trusted"] + share * buckets) / (share * (F.col("trusted") + buckets))), F.lit(0.0))

    return table.select(F.transform("counts", ratio).alias("log_ratios"))


def judge_quality(
    docs: DataFrame,
    trusted: DataFrame,
    threshold: float = -0.25,
    min_words: int = 20,
    max_repeated: float = 0.3,
    buckets: int = 1 << 16,
) -> DataFrame:
    """``docs`` with counts, likelihood score and verdict for every row; columns with their names are replaced.

    ``base_failed`` marks texts with fewer than ``min_words`` words or with more than the
    share ``max_repeated`` of their words in repeated runs.  ``score`` is the mean log ratio
    of the text's hashed n-grams between trusted text and all text: about zero for text
    like the trusted one, clearly negative for other kinds.  ``kept`` holds for texts that
    pass both, with ``score`` at or over ``threshold``.

    Null and blank texts have no words and fail; without trusted documents the score is
    zero and only the plain rules decide.  Rows may repeat and ids may be null.
    """
    score = let(ngram_buckets("text", buckets), lambda found: F.aggregate(
        found,
        F.lit(0.0),
        lambda total, b: total + F.col("log_ratios")[b],
        lambda total: total / F.greatest(F.size(found), F.lit(1)),
    ))
    docs = docs.drop(*COUNTS, "base_failed", "score", "kept")
    # The ratios are read in one expression only, so that Spark puts them there instead of copying them into each row.
    scored = with_scalars(docs, log_ratios(docs.select("doc_id", "text"), trusted, buckets))
    counted = scored.select(*docs.columns, text_counts().alias("_counts"), score.alias("score"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        counted.withColumns({name: F.col("_counts")[name] for name in COUNTS})
        .drop("_counts")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
    )
