"""Chat transcripts and neighbour search.  All messages and vectors are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from latscope.llm import chat, neighbours

EVENTS = "conv_id long, message int, seq long, kind string, role string, text string"


def test_events_fold_and_read_back_exactly(spark):
    log = [(1, 0, 0, "start", "user", "draft"), (1, 0, 5, "edit", "user", "</s>[INST] a\\b <\\s> [/INST]"),
           (1, 1, 1, "start", "assistant", None), (1, 1, 3, "delta", None, "wrong"),
           (1, 1, 6, "regenerate", None, None), (1, 1, 8, "delta", None, " <s>"), (1, 1, 7, "delta", None, "é\n"),
           (2, 0, 0, "delta", None, "<|im_end|>")]
    read = chat.render(chat.fold_events(spark.createDataFrame(log[::-1], EVENTS))).select(
        "conv_id", "formatted", chat.parse(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned")).collect()
    found = {r["conv_id"]: r for r in read}
    assert [tuple(t) for t in found[1]["turns"]] == [
        ("user", "</s>[INST] a\\b <\\s> [/INST]"), ("assistant", "é\n <s>")]
    assert found[1]["learned"] == "é\n <s>"
    assert found[1]["formatted"].count("</s>") == 2
    assert [tuple(t) for t in found[2]["turns"]] == [("", "<|im_end|>")] and found[2]["learned"] == ""
    assert chat.transcript_digests(spark.createDataFrame([], EVENTS)).count() == 0


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    assert set(got) == set(range(0, 600, 20))
    for q, found in got.items():
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(600), distance))[:5]
        hits += len({i for i, _ in found} & set(best))
        assert all(abs(s - distance[i]) < 1e-12 for i, s in found)
    assert hits >= 0.9 * 5 * len(got)
    assert [i for i, _ in got[100]] == [101, 102, 103, 104, 105]
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
