"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from retailcycle.llm.simhash import drop_near_copies, fingerprint_of, similar_fingerprints, simhash_duplicates

UNSIGNED = (1 << 64) - 1


def fingerprint_by_definition(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes: dict, linked) -> dict:
    group = {key: key for key in nodes}

    def root(key):
        while group[key] != key:
            key = group[key]
        return key

    keys = sorted(nodes)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if linked(nodes[a], nodes[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {key: root(key) for key in keys}


def test_fingerprints_follow_the_definition():
    texts = [None, "", " \n", "One", "one TWO", "Ärger Über É x a b c", "a b c d a b c d a", "x" * 9000, "q\x0bw\x0ce r\x1ct"]
    assert [fingerprint_of(t) & UNSIGNED for t in texts] == [fingerprint_by_definition(t) for t in texts]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "\t\n", 3: "short"}
    while len(texts) < 260:
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(rng.randint(1, 300))]
        for _ in range(rng.choice((1, 1, 4))):
            texts[len(texts)] = " ".join(words)
            words[rng.randrange(len(words))] = "edited"
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, fingerprint string")
    found = simhash_duplicates(docs).collect()
    prints = {key: fingerprint_by_definition(text) for key, text in texts.items()}
    expected = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {row.doc_id: row.fingerprint & UNSIGNED for row in found} == prints
    assert {row.doc_id: row.component_id for row in found} == expected
    assert len(set(expected.values())) < len(expected) - 20


def test_every_close_pair_of_fingerprints_is_found(spark):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(60)]
    prints = {s ^ sum({1 << rng.randrange(64) for _ in range(n)}) for s in seeds for n in (0, 1, 2, 3, 4)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    frame = spark.createDataFrame([(signed(x),) for x in prints], "fingerprint long")
    found = {(row.a, row.b) for row in similar_fingerprints(frame).collect()}
    expected = {
        tuple(sorted((signed(a), signed(b)))) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2
    }
    assert found == expected


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "alone here now")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash_duplicates(docs).collect()) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert simhash_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    text, near = " ".join(f"w{i}" for i in range(400)), " ".join(f"w{i}" for i in range(399))
    rows = [(1, text, "a"), (1, "another text altogether", "b"), (2, near, "c"), (3, "twice the same row", "d"), (3, "twice the same row", "d"), (None, text, "e"), (None, "no id here", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = drop_near_copies(docs)
    assert found.columns == docs.columns and sorted(row.source for row in found.collect()) == ["a", "b", "d", "f"]
