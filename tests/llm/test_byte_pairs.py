"""Byte-level BPE against the tokenizer library, on made-up texts of all kinds of characters."""

from __future__ import annotations

import random
import subprocess
import sys
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from latscope.llm import byte_pairs, queries
from latscope.llm.tokens import PATTERN, vocabulary_path

ODD_TEXTS = ["", " ", "\n\n", "  two  spaces \n next", "'s's're we'll 'tis O'Neill's", "x" * 5000, "ab" * 4000, " " * 2000,
             "1234 ½ ٣٤", "naïve 中文 😀😀 \x1c\x85", "<|endoftext|>"]


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.codec(vocabulary_path())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("all", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(codec, library):
    draw = random.Random(5)
    letters = " \n\t''stremvldx19,!é中　\x1c \x85\U0001F600٣"
    texts = ODD_TEXTS + ["".join(draw.choices(letters, k=draw.randrange(14))) for _ in range(5000)]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text), text
        assert codec.decode(ids, codec.ends(ids)) == text.encode()


def test_a_part_of_the_tokens_decodes_alone(codec):
    text = "whole documents, and parts of them"
    (ids,) = codec.encode([text])
    ends = codec.ends(ids)
    assert codec.decode(ids[2:5], ends[2:5]) == text.encode()[ends[1]:ends[4]]


def test_long_pieces_merge_like_short_ones(codec):
    piece = b"abcabcbaabbccabcabc hello" * 8
    assert codec.merge_long(piece) == codec.merge(piece)


def test_pieces_met_before_can_be_forgotten(codec, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_KEPT_PIECES", 3)
    text = "more pieces than are kept, more pieces than are kept"
    (ids,) = codec.encode([text])
    assert ids.tolist() == library.encode_ordinary(text)


def test_column_of_texts(spark, library):
    rows = [*enumerate(ODD_TEXTS), (99, None), (0, "")]
    docs = spark.createDataFrame(rows, "ids long, text string")      # a column called like a field
    tokens = byte_pairs.encoded("text", vocabulary_path())
    found = docs.select("*", tokens.alias("tokens")).select(
        "text", "tokens.ids", byte_pairs.token_count(F.col("tokens")).alias("n"),
        byte_pairs.decoded(F.col("tokens"), vocabulary_path()).alias("back")).collect()
    assert len(found) == len(rows)
    for row in found:
        expected = library.encode_ordinary(row["text"] or "")
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected and row["n"] == len(expected)
        assert row["back"] == (row["text"] or "").encode()
    assert docs.limit(0).select(tokens).count() == 0


def test_encoding_and_decoding_in_one_process(spark, library):
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS), (99, None), (0, "")], "ids long, text string")
    both = docs.select("text", byte_pairs.encoded_and_decoded("text", vocabulary_path()).alias("tokens"))
    found = both.select("text", "tokens.*").collect()
    assert len(found) == docs.count()
    for row in found:
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_documents_are_encoded_and_decoded_by_one_process(spark, sf0001):
    plan = queries.encoded_documents(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_character_classes_take_little_memory():
    byte_pairs.character_classes()          # loads the library
    tracemalloc.start()
    try:
        classes = byte_pairs.character_classes.__wrapped__()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.array_equal(classes, byte_pairs.character_classes())
    assert peak < 8 << 20


def test_workers_need_no_pandas():
    """Every Python worker would hold its own copy of it."""
    code = "import sys, latscope.llm.byte_pairs; sys.exit('pandas' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code], env={"PYTHONPATH": ":".join(sys.path)}).returncode == 0
