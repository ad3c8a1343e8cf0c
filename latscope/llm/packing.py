"""Best-fit packing of documents into training sequences of fixed length.

A document's tokens end with a separator.  Documents longer than a sequence
are cut into full sequences, with the remainder first; everything else stays
whole.  Packing is bulk-synchronous best fit: in each round, all pieces of the
greatest length left meet the smallest gaps that hold them, rank by rank; gaps
shrink, and pieces that found none open new sequences.

Pieces of one length are interchangeable, and so are sequences that were
filled alike.  A round therefore works on runs (length, how many) and (gap,
how many), of which there are no more than a sequence has tokens, whatever the
size of the corpus.  The result is a short plan: pieces of rank r.. of a length
go to sequences s.. at one offset.  Spark tokenizes, ranks the pieces of each
length and looks up their places; only the count of each length leaves it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latscope.llm.tokens import encoder
from latscope.operators.materialize import stored

SEQUENCE = 2048
SEPARATOR = b"\0\0\0\0"  # id 0
_BATCH_CHARS = 1 << 20
_RANKS = 1 << 48


def cut(n_tokens: int, most: int = SEQUENCE) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be short."""
    first = (n_tokens - 1) % most + 1
    return [(0, first), *((s, most) for s in range(first, n_tokens, most))]


def pieces(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
           most: int = SEQUENCE, special: tuple[tuple[str, int], ...] = ()) -> DataFrame:
    """One row for each piece: doc_id, piece, start, length, ids_crc32.

    ``task`` and ``task_rank`` number the pieces of each length within a task.
    """
    def cut_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen, encode = TaskContext.get().partitionId(), defaultdict(int), encoder(vocabulary, special).encode
        for batch in batches:
            for rows in _by_size(batch):
                out = []
                for i, t in zip(rows["doc_id"], rows["text"]):
                    ids = encode(t or "") + SEPARATOR
                    for k, (start, length) in enumerate(cut(len(ids) // 4, most)):
                        crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
                        out.append((i, k, start, length, crc, task, seen[length]))
                        seen[length] += 1
                columns = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"]
                yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        cut_up, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long")


def _by_size(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    sizes = batch["text"].str.len().fillna(0).astype("int64")
    for _, rows in batch.groupby(sizes.cumsum() // _BATCH_CHARS, sort=True):
        yield rows


@dataclass
class Plan:
    """Runs of pieces placed alike, in the order of (length, first rank)."""

    key: np.ndarray        # length * _RANKS + first rank
    sequence: np.ndarray   # sequence of the first piece; the next ones follow
    offset: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = length * _RANKS + rank
        at = np.searchsorted(self.key, wanted, side="right") - 1
        return self.sequence[at] + wanted - self.key[at], self.offset[at]


def best_fit(counts: dict[int, int], most: int = SEQUENCE) -> Plan:
    """Pack ``counts[length]`` pieces of each length into sequences of ``most`` tokens."""
    placed: list[tuple[int, int, int]] = []
    gaps: list[int] = []                                       # in ascending order
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, how many)
    opened = 0

    def put_back(gap: int, run: tuple[int, int]) -> None:
        if not runs[gap]:
            insort(gaps, gap)
        runs[gap].append(run)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                new = -(-left // (most // length))
                put_back(most, (opened, new))
                opened += new
                continue
            gap = gaps[at]
            first, n = runs[gap].pop()
            if not runs[gap]:
                gaps.pop(at)
            used = min(n, left)
            if used < n:
                put_back(gap, (first + used, n - used))
            placed.append((length * _RANKS + rank, first, most - gap))
            rank, left = rank + used, left - used
            if gap > length:
                put_back(gap - length, (first, used))
    table = np.array(sorted(placed), dtype=np.int64).reshape(-1, 3)
    return Plan(table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy())


def pack(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
         most: int = SEQUENCE, special: tuple[tuple[str, int], ...] = ()) -> DataFrame:
    """The place of every piece of every document; a null text is empty.

    ``special`` names strings that are single tokens in the texts too, with their ids.
    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Repeated rows are packed each for itself.
    """
    cut_up = stored(pieces(docs, vocabulary, doc_id, text, most, special), "pieces")
    by_task = cut_up.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit(counts, most)

    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    find.__annotations__ = {"length": pd.Series, "rank": pd.Series, "return": pd.DataFrame}
    place = F.pandas_udf(find, "sequence_id long, offset long")
    return (cut_up.join(starts, ["length", "task"])
            .withColumn("place", place("length", F.col("before") + F.col("task_rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
