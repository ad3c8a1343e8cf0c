"""Periodic runs against a search through all periods, on made-up texts of few different words."""

from __future__ import annotations

import hashlib
import random

from latscope.llm.word_runs import run_report, texts_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by trying each period at each word."""
    found = {}
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(6, 4 * period):
                found.setdefault((i, length), period)      # multiples of a period come later
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str], runs) -> str:
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def made_up_texts(n: int) -> list[str]:
    draw = random.Random(8)
    out = []
    for _ in range(n):
        words = draw.choices("abcdefg"[:draw.choice([1, 2, 3, 5])], k=draw.randrange(70))
        start, period = draw.randrange(20), draw.randrange(1, 7)
        for i in range(start + period, len(words)):
            if draw.random() < 0.98:
                words[i] = words[i - period]
        out.append(draw.choice([" ", "\n", " \t"]).join(words))
    return out


def test_runs_equal_those_of_a_search_through_all_periods():
    texts = made_up_texts(3000)
    for text, (words, runs) in zip(texts, texts_runs(texts), strict=True):
        assert runs == all_runs(text.split()), text
        assert b" ".join(words).decode().split() == text.split()


def test_very_long_texts():
    (_, one), (_, seven), (_, none) = texts_runs(["x " * 100_000, "a b c d e f g " * 20_000,
                                                  " ".join(map(str, range(100_000)))])
    assert (one, seven, none) == ([(0, 100_000, 1)], [(0, 140_000, 7)], [])


def test_report(spark):
    texts = [*made_up_texts(300), None, "", "  ", "a a a a a a a", "same same same same same same", "b b b b b b c c c c c c"]
    rows = [(i, t, "taken") for i, t in enumerate(texts)] + [(0, texts[0], "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = run_report(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (texts[row["doc_id"]] or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = all_runs(words)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        assert row["n_runs"] == len(runs)
        assert (row["start"], row["length"], row["period"]) == best
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()
    assert run_report(docs.limit(0)).count() == 0
