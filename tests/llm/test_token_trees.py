"""Counts after edits against encoding the edited text anew."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailcycle.llm.token_trees import CUT, EDITS, TokenTree, counter, personal_data_edits, with_edited_text, with_token_tree


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_any_edit_gives_the_count_of_the_new_text(ranks):
    rng, count = random.Random(9), counter(ranks)
    parts = ["word", " ", " ", " ", "  ", "\n", "'s", "é", "12", "!", "longerword ", " and the "]
    made = lambda most: "".join(rng.choices(parts, k=rng.randint(0, most)))
    for _ in range(300):
        text = made(1500)
        tree = TokenTree.of(text, count)
        for _ in range(8):
            start = rng.randint(0, len(text))
            length = min(rng.choice((0, 1, 2, 30, 700)), len(text) - start)
            new = made(rng.choice((0, 1, 5)))
            text, _ = (tree.edit(text, start, length, new, count))
            assert (tree.chars[1], tree.tokens[1]) == (len(text), count(text))


def test_only_the_surroundings_are_encoded(ranks):
    count, text = counter(ranks), "some plain words " * 20_000
    _, encoded = TokenTree.of(text, count).edit(text, 170_005, 3, "x", count)
    assert encoded < 2000 and CUT.search(text)


def test_text_without_spaces_is_cut_at_punctuation(ranks):
    count, text = counter(ranks), "\u65e5\u672c\u8a9e\u306e\u6587\u7ae0\u3067\u3059\u3002" * 3_000
    tree = TokenTree.of(text, count)
    new, encoded = tree.edit(text, 14_003, 2, "x", count)
    assert encoded < 2000 and tree.tokens[1] == count(new)


@pytest.mark.parametrize("space", [" ", "\n", "\r\n\t"])
def test_white_space_of_any_length(spark, ranks, space):
    tokenizer = Tokenizer.from_file(ranks.removesuffix(".tiktoken") + ".json")
    texts = [f"a{space * (2_000_000 // len(space))}b c", f"a b{space * (1_200_000 // len(space))}"]
    found = with_token_tree(spark.createDataFrame([(text,) for text in texts], "text string"), ranks).select("n_tokens").collect()
    assert [row.n_tokens for row in found] == [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]


def test_rows_with_edits(spark, ranks):
    # Made-up addresses for the test.
    texts = ["mail me@mail.example now or 10.0.0.17", None, "", "plain", "plain"]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    edited = with_edited_text(with_token_tree(docs, ranks).withColumn("edits", personal_data_edits("text")), ranks)
    rows = edited.collect()
    count = counter(ranks)
    assert [row.text for row in rows] == ["mail [EMAIL] now or [IP]", *texts[1:]]
    assert [row.n_tokens for row in rows] == [count(row.text or "") for row in rows]
    odd = F.lit(None).cast(EDITS)
    insert = F.array(F.lit(None), F.struct(F.lit(99).alias("start"), F.lit(-1).alias("length"), F.lit("!").alias("replacement"))).cast(EDITS)
    again = edited.withColumn("edits", F.when(F.col("doc_id") == 1, insert).otherwise(odd))
    assert [row.text for row in with_edited_text(again, ranks).collect()] == ["mail [EMAIL] now or [IP]", "!", *texts[2:]]
    assert with_token_tree(docs.limit(0), ranks).count() == 0
