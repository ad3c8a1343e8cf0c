"""Runs of periodic words in texts, and texts without their repetitions.

A run is a stretch of words that repeats its first few words (the period) at
least four times over, is six words long or longer, and can't be extended.
Such a run of period p makes two occurrences of one phrase, p words apart, that
can be extended neither to the right nor to the left: a maximal pair.  So runs
are found by enumerating maximal pairs:

1. Words become numbers, and the text's suffixes are sorted by doubling: ranks by
   the first word, then by two, four and so on.  Kept ranks also give the number of
   words that neighbouring suffixes share.
2. The tree of suffixes with a common beginning is climbed from the bottom.  Every
   interval holds the positions of its suffixes in text order, with the class of
   the word to their left.  Where intervals join, positions of different classes
   are maximal pairs, of a length that the join gives.
3. A pair is a run if it is at least three times as long as its distance.  Of all
   positions in an interval only the nearest can have the least period, so each
   position of the smaller side looks at its neighbours only.

Only suffixes whose first five words come back in the same text enter the tree, as
shorter pairs are too short for a run.  White space is that of ASCII; other text counts as words.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_REPEATS = 4
#: The shortest maximal pair of a run: six words of period one.
LEAST_PAIR = LEAST_WORDS - 1
_BATCH_WORDS = 1 << 18

Run = tuple[int, int, int]  # start, length, period


def suffix_ranks(words: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until they all differ.

    ``text`` tells which text a word belongs to; suffixes end with their text.
    Equal ranks mean equal words.  Rank 0 is kept for what lies behind the end.
    """
    n = len(words)
    last = np.append(text[1:] != text[:-1], True)
    ends = np.flatnonzero(last)[np.searchsorted(np.flatnonzero(last), np.arange(n))] + 1
    key = text.astype(np.int64) * (int(words.max()) + 1) + words
    levels = [np.unique(key, return_inverse=True)[1] + 1]
    reach = 1
    while levels[-1].max() < n:
        ranks = levels[-1]
        behind = np.zeros(n, np.int64)
        inside = np.flatnonzero(np.arange(n) + reach < ends)
        behind[inside] = ranks[inside + reach]
        levels.append(np.unique(ranks * (n + 1) + behind, return_inverse=True)[1] + 1)
        reach *= 2
    return levels


def common_words(levels: Sequence[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` (of one text each) have in common."""
    padded = [np.append(ranks, 0) for ranks in levels]
    n, shared = len(levels[0]), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = np.minimum(a + shared, n), np.minimum(b + shared, n)
        same = (padded[k][x] == padded[k][y]) & (x < n) & (y < n)
        shared += same.astype(np.int64) << k
    return shared


def maximal_pairs(order: list[int], shared: list[int], left: list[int]) -> Iterator[Run]:
    """Runs, as (start, length, period), from suffixes in order.

    ``shared[i]`` is how many words suffix i has in common with the next one.
    ``left`` gives the class of the word before each position.  A run may
    also come with multiples of its period.
    """
    def join(some: list[int], others: list[int], length: int) -> Iterator[Run]:
        few, many = sorted((some, others), key=len)
        most = length // (LEAST_REPEATS - 1)
        for p in few:
            at = bisect_left(many, p)
            for q in many[max(at - 1, 0):at + 1]:
                if abs(p - q) <= most and left[p] != left[q]:
                    yield min(p, q), length + abs(p - q), abs(p - q)
        for p in few:
            insort(many, p)
        joined.append(many)

    joined: list[list[int]] = []
    intervals: list[tuple[int, list[int]]] = []   # open intervals: common words, positions
    for position, length in zip(order, shared):
        current = [position]
        while intervals and intervals[-1][0] >= length:
            common, positions = intervals.pop()
            yield from join(positions, current, common)
            current = joined.pop()
        if length >= LEAST_PAIR:
            intervals.append((length, current))


def runs_of(words: np.ndarray, text: np.ndarray) -> list[Run]:
    """The runs of several texts, in the order of start and period.

    ``words`` numbers the words of the texts one after the other, ``text`` rises from text to text.
    """
    if len(words) < LEAST_WORDS:
        return []
    use = np.flatnonzero(_with_repeats(words, text))
    if not len(use):
        return []
    words, text = words[use], text[use]
    levels = suffix_ranks(words, text)
    order = np.argsort(levels[-1], kind="stable")
    shared = np.append(common_words(levels, order[:-1], order[1:]), 0)
    shared[:-1][text[order[:-1]] != text[order[1:]]] = 0
    inside = (shared >= LEAST_PAIR) | np.append(False, shared[:-1] >= LEAST_PAIR)
    left = np.append(-1, words[:-1])
    left[np.append(True, text[1:] != text[:-1])] = -1
    found: dict[tuple[int, int], int] = {}
    for start, length, period in maximal_pairs(order[inside].tolist(), shared[inside].tolist(), left.tolist()):
        found[start, length] = min(period, found.get((start, length), period))
    return sorted((int(use[start]), length, period) for (start, length), period in found.items())


def _with_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Words of texts in which five successive words come back within a quarter of the text's length."""
    n = len(words) - LEAST_PAIR + 1
    mixed = text[:n].astype(np.uint64)
    for k in range(LEAST_PAIR):
        mixed = (mixed ^ words[k:n + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    order = np.argsort(mixed, kind="stable")
    again = mixed[order[1:]] == mixed[order[:-1]]
    a, b = order[:-1][again], order[1:][again]
    sizes = np.bincount(text)
    near = (text[a] == text[b]) & (b - a <= sizes[text[a]] // LEAST_REPEATS)
    return np.isin(text, text[a[near]])


def kept_words(n: int, runs: Sequence[Run]) -> np.ndarray:
    """Which of ``n`` words stay if every run shrinks to its first period."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:n]) == 0


def texts_runs(texts: Sequence[str | None]) -> Iterator[tuple[list[bytes], list[Run]]]:
    """The words and the runs of each text; null is an empty text."""
    pending: list[list[bytes]] = []
    size = 0

    def found() -> Iterator[tuple[list[bytes], list[Run]]]:
        lengths = np.array([len(words) for words in pending])
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(pending)), np.int64, size)
        runs = runs_of(words, np.repeat(np.arange(len(pending)), lengths))
        first = np.cumsum(lengths) - lengths
        cuts = np.searchsorted([r[0] for r in runs], [*first, size]).tolist() if runs else [0] * (len(pending) + 1)
        for i, own in enumerate(pending):
            yield own, [(start - int(first[i]), length, period) for start, length, period in runs[cuts[i]:cuts[i + 1]]]

    for t in texts:
        words = (t or "").encode().split()     # at ASCII white space
        if pending and size + len(words) > _BATCH_WORDS:
            yield from found()
            pending, size = [], 0
        pending.append(words)
        size += len(words)
    if pending:
        yield from found()


def periodic_runs(text: str | Column) -> Column:
    """A struct of a text's ``runs`` and its ``collapsed`` text.

    ``runs`` is an array of (start, length, period) in words, in that order of start, then
    period.  ``collapsed`` joins the words that stay by spaces.  A null text is empty.
    """
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for words, runs in texts_runs(texts):
                if runs:
                    words = [words[i] for i in np.flatnonzero(kept_words(len(words), runs)).tolist()]
                rows.append((runs, b" ".join(words).decode()))
            yield pd.DataFrame({"runs": [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in rows],
                                "collapsed": [text for _, text in rows]})

    find.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(find, "runs array<struct<start long, length long, period long>>, collapsed string")(
        F.col(text) if isinstance(text, str) else text)


def run_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its number of runs, its strongest run and digests.

    The strongest run has the greatest length for its period; the first one wins, then the
    one of the least period.  ``runs_sha256`` digests a line "start,length,period" for each
    run, ``collapsed_sha256`` the collapsed text.  Repeated rows are reported each for itself.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), periodic_runs(text).alias("found"))
    runs = F.col("found.runs")
    strongest = F.array_max(F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"), (-r["period"]).alias("below"),
        r["length"].alias("length"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), strongest.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", (-F.col("best.before")).alias("start"), "best.length", (-F.col("best.below")).alias("period"),
             F.expr("1000 * best.length div -best.below").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
