"""Removal of passages that occur earlier in the corpus, by relative Lempel-Ziv parsing.

The corpus itself is the reference.  Its index is dealt over all tasks in blocks, and each
text is factored against every block that holds something of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcycle.llm.ngrams import WordKeys, mixed

#: Words of the runs that decide which block of the index a window belongs to.
ANCHOR = 8
#: Windows in one entry of the index at most.
ENTRY = 64
BASE = np.uint64(0x9E3779B97F4A7C15)
#: The inverse of BASE, so that their product is 1 in 64 bits.
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
START_BITS = 32
#: Bytes kept of a window's hash.  Only windows with one anchor are compared, which has 8 bytes of its own.
WINDOW_BYTES = 6
WORD = re.compile(rb"[^\x20\x09-\x0D]+")

PLACED = "document long, at long"
FACTORS = "array<struct<start:long,length:long,from_document:long,from_start:long>>"


def token_blocks(batch: pa.RecordBatch, known: WordKeys, tokens_at_once: int = 1 << 19) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in blocks of bounded size, with the keys of all words of their ``text`` and how many each row has."""
    keys, lengths, size, first = [], [], 0, 0
    for row, text in enumerate(batch.column("text")):
        words = (text.as_py() or "").encode().split()  # bytes are split at ASCII white space only
        keys.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        lengths.append(len(words))
        size += len(words)
        if size >= tokens_at_once or row + 1 == len(batch):
            yield batch.slice(first, row + 1 - first), np.concatenate(keys), np.array(lengths)
            keys, lengths, size, first = [], [], 0, row + 1


def run_hashes(keys: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each of ``lengths``, the hashes of all runs of so many words: differences of sums of powers."""
    powers = np.cumprod(np.full(len(keys), BASE))
    back = np.cumprod(np.full(len(keys), INVERSE))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(keys * powers)))
    return [mixed((sums[n:] - sums[:-n]) * back[: len(keys) - n + 1]) for n in lengths]


def smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of every ``reach`` neighbouring values."""
    wide, found = 1, values
    while wide < reach:
        step = min(wide, reach - wide)
        found = np.minimum(found[:-step], found[step:])
        wide += step
    return found


def index_entries(texts: DataFrame, window: int) -> DataFrame:
    """Hashes of all windows of ``window`` words, in entries of neighbours with one ``anchor``.

    The anchor is the smallest hash of the shorter runs in a window, so equal windows have
    the same one, and most neighbours share it.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordKeys()
        for batch in batches:
            for rows, keys, lengths in token_blocks(batch, known):
                if len(keys) < window:
                    continue
                short, windows = run_hashes(keys, (min(ANCHOR, window), window))
                anchors = smallest_in_reach(short, window - min(ANCHOR, window) + 1)
                ends = lengths.cumsum()
                text = np.repeat(np.arange(len(lengths)), lengths)[: len(windows)]
                starts = np.flatnonzero(np.arange(len(windows)) + window <= ends[text])
                if not len(starts):
                    continue
                text, anchors = text[starts], anchors[starts]
                within = starts - (ends - lengths)[text]
                first = np.flatnonzero(
                    np.concatenate(([True], (np.diff(anchors) != 0) | (np.diff(text) != 0))) | (within % ENTRY == 0)
                )
                offsets = WINDOW_BYTES * np.append(first, len(starts)).astype(np.int32)
                hashes = windows[starts].view(np.uint8).reshape(-1, 8)[:, :WINDOW_BYTES].tobytes()
                held = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(hashes)])
                at = rows.column("at").to_numpy()[text[first]] + within[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[first].view(np.int64)), pa.array(rows.column("document").to_numpy()[text[first]]), pa.array(at), held],
                    ["anchor", "document", "at", "windows"],
                )

    return texts.mapInArrow(index, f"anchor long, {PLACED}, windows binary")


def earlier_windows(entries: DataFrame) -> DataFrame:
    """Runs of ``n`` windows from ``document``, ``at`` on that occur earlier, from ``from_document``, ``from_at`` on.

    Each task goes through its block of the index in order and keeps no more than the
    different windows of one anchor.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_anchor, known = None, [np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in batches:
            if not len(batch):
                continue
            anchors, documents, at = (batch.column(name).to_numpy() for name in ("anchor", "document", "at"))
            held = batch.column("windows")
            counts = pa.compute.binary_length(held).to_numpy() // WINDOW_BYTES
            row = np.repeat(np.arange(len(counts)), counts)
            # Windows with different anchors differ; some bytes of the anchor tell them apart here.
            windows = np.empty((len(row), 8), np.uint8)
            windows[:, :WINDOW_BYTES] = np.frombuffer(b"".join(held.to_pylist()), np.uint8).reshape(-1, WINDOW_BYTES)
            windows[:, WINDOW_BYTES:] = anchors.view(np.uint8).reshape(-1, 8)[row, : 8 - WINDOW_BYTES]
            windows = windows.view(np.uint64)[:, 0]
            documents, at = documents[row], at[row] + np.arange(len(row)) - np.repeat(counts.cumsum() - counts, counts)

            found, first, which = np.unique(windows, return_index=True, return_inverse=True)
            from_document, from_at = documents[first], at[first]
            if anchors[0] == open_anchor and len(known[0]):
                place = np.searchsorted(known[0], found).clip(max=len(known[0]) - 1)
                seen = known[0][place] == found
                from_document[seen], from_at[seen] = known[1][place[seen]], known[2][place[seen]]
            last = anchors[row[first]] == anchors[-1]
            left = [found[last], from_document[last], from_at[last]]
            if anchors[-1] == open_anchor:
                new = ~np.isin(known[0], left[0])
                left = [np.concatenate((old[new], more)) for old, more in zip(known, left)]
                order = np.argsort(left[0])
                left = [column[order] for column in left]
            open_anchor, known = anchors[-1], left

            from_document, from_at = from_document[which], from_at[which]
            later = np.flatnonzero((documents != from_document) | (at != from_at))
            if not len(later):
                continue
            row, documents, at, from_document, from_at = (c[later] for c in (row, documents, at, from_document, from_at))
            follows = (np.diff(row) == 0) & (np.diff(at) == 1) & (np.diff(from_document) == 0) & (np.diff(from_at) == 1)
            start = np.flatnonzero(np.concatenate(([True], ~follows)))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c[start]) for c in (documents, at)), pa.array(np.diff(np.append(start, len(later)))), *(pa.array(c[start]) for c in (from_document, from_at))],
                ["document", "at", "n", "from_document", "from_at"],
            )

    blocks = entries.repartition("anchor").sortWithinPartitions("anchor", "document", "at")
    return blocks.mapInArrow(look_up, f"{PLACED}, n long, from_document long, from_at long")


def parsed(runs: list[dict], window: int) -> list[tuple[int, int, int, int]]:
    """Factors of a text, greedily from left to right, from its ``runs`` of windows that occur earlier.

    A factor goes on as long as its source does.  Windows across its end can occur
    elsewhere, so the next factor starts at that border and may come from another source.
    """
    factors: list[list[int]] = []
    end = 0
    for run in runs:
        start, stop, source, source_start = run["start"], run["start"] + run["n"] - 1 + window, run["document"], run["from_start"]
        if factors and start <= end and factors[-1][2] == source and factors[-1][3] - factors[-1][0] == source_start - start:
            factors[-1][1] = stop - factors[-1][0]
        else:
            cut = max(0, end - start)
            factors.append([start + cut, stop - start - cut, source, source_start + cut])
        end = stop
    return [tuple(factor) for factor in factors]


def without_spans(text: str, factors: list[tuple[int, int, int, int]]) -> str:
    """``text`` without the words of ``factors`` and the white space after each of these words."""
    data = text.encode()
    starts = [match.start() for match in WORD.finditer(data)] + [len(data)]
    kept, done = [], 0
    for start, length, *_ in factors:
        kept.append(data[done : starts[start]])
        done = starts[start + length]
    return b"".join([*kept, data[done:]]).decode()


def document_order() -> Column:
    """``doc_id`` as a number that sorts null first."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))


def text_place() -> Column:
    """Start of a text among the places of its document.  Rows with one id but different texts do not overlap."""
    return F.shiftleft(F.pmod(F.xxhash64("text"), F.lit((1 << 31) - 1)), START_BITS)


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` without passages that occur earlier, with ``n_words``, ``n_removed`` and ``factors``.

    A word goes if it lies in a run of ``window`` words that also starts earlier: in a
    document with a smaller ``doc_id``, or further ahead in the same one.  Runs are judged
    on the given texts, whatever is removed from them.  ``factors`` says for each removed
    span where it starts, how many words it has, and in which document and at which word
    the earlier one is found.  Words end at ASCII white space and are compared exactly, by
    64-bit hashes; the white space between the words that stay is kept.

    Null texts stay null and have no words.  Rows without ``doc_id`` come first.  Rows that
    repeat an id and text count as one document, so they take nothing from each other; rows
    with one id but different texts follow each other in a fixed order.  Input columns with
    the names of the new ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "factors")
    texts = docs.select("text", document_order().alias("document"), text_place().alias("at"))
    found = earlier_windows(index_entries(texts, window))
    within = lambda at: F.col(at).bitwiseAND((1 << START_BITS) - 1)
    run = F.struct(within("at").alias("start"), "n", F.col("from_document").alias("document"), within("from_at").alias("from_start"))
    runs = found.groupBy(F.col("document").alias("_document"), F.shiftright("at", START_BITS).alias("_text")).agg(
        F.sort_array(F.collect_list(run)).alias("_runs")
    )

    @F.pandas_udf(f"text string, n_words long, n_removed long, factors {FACTORS}")
    def cleaned(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, runs):
            factors = parsed(found, window) if found is not None else []
            rows.append((
                without_spans(text, factors) if factors else text,
                len((text or "").encode().split()),
                sum(length for _, length, *_ in factors),
                [dict(zip(("start", "length", "from_document", "from_start"), factor)) for factor in factors],
            ))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed", "factors"])

    keyed = docs.withColumns({"_document": document_order(), "_text": F.shiftright(text_place(), START_BITS)})
    # The same join at every size: the runs grow with the texts.
    joined = keyed.join(runs.hint("merge"), ["_document", "_text"], "left").withColumn("_cleaned", cleaned("text", "_runs"))
    return joined.select(*(F.col("_cleaned.text").alias("text") if c == "text" else c for c in docs.columns), "_cleaned.n_words", "_cleaned.n_removed", "_cleaned.factors")
