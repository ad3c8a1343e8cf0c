"""Which tokens of two vocabularies cover the same text.

A text's tokens in vocabulary A (byte-level BPE) and B (pieces with byte
fallback) are read side by side, always going on with the one that ends first.
Two tokens that are met together share bytes and are linked; where both end at
the same byte, a group of tokens is complete.

Neither vocabulary has a token that reaches over the end of a word into the
white space behind it.  Words with the white space before them are therefore
tokenized and aligned once, and reused wherever they occur.

How many documents link a pair of ids takes a pass over all documents:

1. Tasks align their documents in blocks.  Each block is stored with the links of
   its documents, written as numbers of the block's own list of pairs, and with the
   number of documents that link each pair.
2. The blocks' pairs are added up, and each pair is compared with the highest count of its A id.
3. Every block gets the counts of its own pairs back and adds them up for its documents.

So a pair costs one row for each block that has it, however many documents link it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latscope.llm.tokens import encoder
from latscope.operators.materialize import stored

_WORD = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
_BLOCK_CHARS = 1 << 22
_KEPT_WORDS = 400_000
_NUMBER = np.dtype("<u4")

Group = tuple[Sequence[int], Sequence[int]]


class Aligned(NamedTuple):
    """A word's groups, written "a1,a2|b1;a3|b2,b3", its sizes, and its links.

    Links are numbers a * 2^32 + b of 64 bits, kept as bytes to save memory.
    """

    text: str
    sizes: tuple[int, int, int]     # tokens of A, of B, groups
    links: bytes

    @property
    def groups(self) -> Iterator[Group]:
        for group in self.text.split(";"):
            a, b = ([int(i) for i in ids.split(",")] for ids in group.split("|"))
            yield a, b


class Aligner(dict):
    """Words met so far with their alignment; None if B doesn't give back a word's bytes."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.a, self.b = encoder(a_path), SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i).replace("▁", " ") for i in range(self.b.get_piece_size())]
        if any("\n" in p or " " in p.lstrip(" ") for p in pieces):
            raise ValueError(f"{b_path} has pieces that reach over the end of a word")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.encode() for i, p in enumerate(pieces)]
        self.b_lengths = list(map(len, self.b_bytes))

    def learn(self, words: Sequence[str]) -> None:
        """Align the words that are new; afterwards all of them are known."""
        new = list(dict.fromkeys(w for w in words if w not in self))
        if new and len(self) + len(new) > _KEPT_WORDS:
            self.clear()
            new = list(dict.fromkeys(words))
        # a line end never joins a word, nor the space that the library puts before it
        for word, b_ids in zip(new, self.b.encode(["\n" + w for w in new], num_threads=1)):
            self[word] = self.align(word, b_ids[2:])

    def align(self, word: str, b_ids: list[int]) -> Aligned | None:
        if b"".join(map(self.b_bytes.__getitem__, b_ids)) != word.encode():
            return None
        a_ids, a_lengths, b_lengths = self.a.ids(word), self.a.lengths, self.b_lengths
        groups, pairs = [], []
        i = j = a_end = b_end = 0
        while i < len(a_ids):
            a, b = a_ids[i], b_ids[j]       # a group begins
            a_end, b_end = a_end + a_lengths[a], b_end + b_lengths[b]
            pairs.append(a << 32 | b)
            some, others = str(a), str(b)
            while a_end != b_end:
                if a_end < b_end:
                    i += 1
                    a = a_ids[i]
                    a_end += a_lengths[a]
                    some += f",{a}"
                else:
                    j += 1
                    b = b_ids[j]
                    b_end += b_lengths[b]
                    others += f",{b}"
                pairs.append(a << 32 | b)
            groups.append(f"{some}|{others}")
            i, j = i + 1, j + 1
        return Aligned(";".join(groups), (len(a_ids), len(b_ids), len(groups)), array("q", pairs).tobytes())

    def words(self, text: str | None) -> list[str]:
        """The text's words, a space before the first, all known now; none if the text can't be aligned."""
        found = _WORD.findall(" " + text) if text else []
        self.learn(found)
        return [] if None in map(self.__getitem__, found) else found


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """The aligner of two vocabulary files, loaded once for each Python process."""
    return Aligner(a_path, b_path)


def aligned(text: str | Column, a_path: str, b_path: str) -> Column:
    """The groups of a text: an array of structs of its ids ``a`` and ``b``.

    Null and empty texts, and texts that vocabulary B changes, have none.
    """
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        use = aligner(a_path, b_path)
        for texts in batches:
            yield pd.Series([[{"a": a, "b": b} for w in use.words(t) for a, b in use[w].groups] for t in texts],
                            dtype=object)

    align.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(align, "array<struct<a array<int>, b array<int>>>")(
        F.col(text) if isinstance(text, str) else text)


class Block(dict):
    """Aligned documents whose words and links are numbered; maps words to their numbers."""

    def __init__(self, use: Aligner):
        super().__init__()
        self.use = use
        self.words: list[Aligned] = []
        self.docs: list[tuple[int | None, str]] = []    # id, digest
        self.texts: list[np.ndarray] = []
        self.chars = 0

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self.words)
        self.words.append(self.use[word])
        return number

    def add(self, doc_id: int | None, text: str | None) -> None:
        numbers = list(map(self.__getitem__, self.use.words(text)))
        digest = sha256(";".join([self.words[n].text for n in numbers]).encode()).hexdigest() if numbers else ""
        self.docs.append((doc_id, digest))
        self.texts.append(np.array(numbers, np.int64))
        self.chars += len(text or "")

    def rows(self, name: int) -> Iterator[pa.RecordBatch]:
        """A row for each document, then one for each pair of ids."""
        doc, word = np.repeat(np.arange(len(self.docs)), [len(t) for t in self.texts]), np.concatenate(self.texts)
        sizes = np.array([w.sizes for w in self.words], np.int64).reshape(-1, 3)
        totals = [np.bincount(doc, sizes[word, k], len(self.docs)).astype(np.int64) for k in range(3)]
        used, times = np.unique(doc * (len(sizes) + 1) + word, return_counts=True)
        doc, word = np.divmod(used, len(sizes) + 1)
        each = np.array([len(w.links) // 8 for w in self.words], np.int64)
        pairs, numbers = np.unique(np.frombuffer(b"".join(w.links for w in self.words), np.int64), return_inverse=True)
        first, counts = (np.cumsum(each) - each)[word], each[word]
        link = numbers[np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
        doc, times = np.repeat(doc, counts), np.repeat(times, counts)
        linked, which = np.unique(doc * (len(pairs) + 1) + link, return_inverse=True)
        times = np.bincount(which, times, len(linked)).astype(_NUMBER)
        doc, link = np.divmod(linked, len(pairs) + 1)
        cuts = np.searchsorted(doc, np.arange(len(self.docs) + 1))
        link = link.astype(_NUMBER)
        doc_ids, digests = zip(*self.docs)
        yield _batch(len(doc_ids), block=np.full(len(doc_ids), name), doc_id=doc_ids, groups_sha256=digests,
                     **dict(zip(("n_a", "n_b", "n_groups"), totals)),
                     links=[link[a:b].tobytes() for a, b in pairwise(cuts)],
                     times=[times[a:b].tobytes() for a, b in pairwise(cuts)])
        yield _batch(len(pairs), block=np.full(len(pairs), name), number=np.arange(len(pairs)), a=pairs >> 32,
                     b=pairs & 0xFFFFFFFF, documents=np.bincount(link, minlength=len(pairs)))


_STORED = pa.schema([(name, pa.int64()) for name in ("block", "doc_id", "n_a", "n_b", "n_groups", "number", "a", "b", "documents")]
                    + [("groups_sha256", pa.string()), ("links", pa.binary()), ("times", pa.binary())])
_STORED_DDL = ", ".join(f"{f.name} {str(f.type).replace('int64', 'long')}" for f in _STORED)


def _batch(size: int, **columns) -> pa.RecordBatch:
    """Rows of a stored block; columns that aren't given are null."""
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
                            for f in _STORED], _STORED)


def alignment_report(docs: DataFrame, a_path: str, b_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its tokens, groups, links, and how common its links are.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links that as many documents
    have as any link of their A id), count_sum (documents that have a link, added up
    over the links) and groups_sha256, a digest of "a1,a2|b1;a3|b2,b3".  Documents that
    can't be aligned have zeros and an empty digest.  Repeated rows count each for itself.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use, name = aligner(a_path, b_path), TaskContext.get().partitionId() << 32
        block = Block(use)
        for batch in batches:
            for i, t in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                block.add(i, t)
                if block.chars >= _BLOCK_CHARS:
                    yield from block.rows(name)
                    name, block = name + 1, Block(use)
        if block.docs:
            yield from block.rows(name)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    blocks = stored(rows.mapInArrow(align, _STORED_DDL), "aligned-blocks")
    pairs = blocks.where(F.col("number").isNotNull()).select("block", "number", "a", "b", "documents")
    counts = pairs.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    known = pairs.join(counts, ["a", "b"]).select(F.col("block").alias("of_block"), "number", "count", "best")

    def add_up(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        count, best = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        count[known["number"]], best[known["number"]] = known["count"], known["best"]
        link = [np.frombuffer(x, _NUMBER) for x in docs["links"]]
        times = [np.frombuffer(x, _NUMBER).astype(np.int64) for x in docs["times"]]
        return docs.drop(columns=["block", "links", "times"]).assign(
            n_links=[int(n.sum()) for n in times], n_best=[int(best[i] @ n) for i, n in zip(link, times)],
            count_sum=[int(count[i] @ n) for i, n in zip(link, times)])

    documents = blocks.where(F.col("number").isNull()).select(
        "block", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links", "times")
    return documents.groupBy("block").cogroup(known.groupBy("of_block")).applyInPandas(
        add_up, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, "
                "count_sum long").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
