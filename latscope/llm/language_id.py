"""Language identification with a byte convolutional network.

A text is cut into windows of ``WINDOW`` bytes.  Filters of several widths
slide over each window's bytes; the maximum of every filter over the window
feeds a softmax over the languages.  A document's language is the one with
the greatest log-probability averaged over all its windows, so every part of
the text counts.  A filter's weights are a table row for each byte value and
place, which makes a convolution a sum of table look-ups.

The network learns in numpy on the caller's side, from one window of each of
at most about ``per_language`` documents of a language; the windows are taken
at places spread over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latscope.llm.samples import per_label_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
_CHUNK = 32


@dataclass
class ByteConvNet:
    languages: list[str]
    tables: list[np.ndarray]   # for each width: place in the filter, byte, filter
    bias: np.ndarray           # for each filter of all widths
    out: np.ndarray            # filter, language
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> ByteConvNet:
        tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        for t in tables:
            t[:, 0] = 0  # byte 0 pads short windows and says nothing
        n = len(WIDTHS) * FILTERS
        return cls(languages, tables, np.zeros(n, np.float32),
                   rng.normal(0, 0.2, (n, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def pooled(self, windows: np.ndarray, places: bool = False):
        """Greatest response of each filter in each window, and where it was."""
        tops, where = [], []
        by_place = np.ascontiguousarray(windows.T).astype(np.intp)
        for table in self.tables:
            w = len(table)
            span = len(by_place) - w + 1
            total = table[0].take(by_place[:span], axis=0, mode="clip")
            more = np.empty_like(total)
            for k in range(1, w):
                total += table[k].take(by_place[k:k + span], axis=0, out=more, mode="clip")
            if places:
                at = total.argmax(0)
                where.append(at)
                tops.append(np.take_along_axis(total, at[None], 0)[0])
            else:
                tops.append(total.max(0))
        return np.concatenate(tops, 1) + self.bias, where

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = []
        for i in range(0, len(windows), _CHUNK):
            top, _ = self.pooled(windows[i:i + _CHUNK])
            parts.append(_log_softmax(np.maximum(top, 0) @ self.out + self.out_bias))
        return np.concatenate(parts)

    def gradients(self, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        top, where = self.pooled(windows, places=True)
        hidden = np.maximum(top, 0)
        error = np.exp(_log_softmax(hidden @ self.out + self.out_bias))
        error[np.arange(len(wanted)), wanted] -= 1
        error /= len(wanted)
        back = (error @ self.out.T) * (top > 0)
        grads = []
        rows, filters = np.arange(len(windows))[:, None], np.arange(FILTERS)[None]
        for i, table in enumerate(self.tables):
            part, g = back[:, i * FILTERS:(i + 1) * FILTERS], np.zeros_like(table)
            for k in range(len(table)):
                np.add.at(g[k], (windows[rows, where[i] + k], filters), part)
            g[:, 0] = 0
            grads.append(g)
        return [*grads, back.sum(0), hidden.T @ error, error.sum(0)]


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def to_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, and the number of windows of each text."""
    raw = [t.encode("utf-8", "replace").lower() for t in texts]
    counts = np.array([max(1, -(-len(b) // WINDOW)) for b in raw])
    padded = b"".join(b.ljust(int(n) * WINDOW, b"\0") for b, n in zip(raw, counts))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), counts


def train(texts: list[str], languages: list[str], epochs: int = 10, batch: int = 64,
          rate: float = 0.01, seed: int = 7) -> ByteConvNet:
    """Fit a network with Adam; each text gives one window.

    Half of the windows of every epoch are cut to a random length, so that the
    network also learns to judge short texts.
    """
    if not texts:
        return ByteConvNet.fresh(["und"], np.random.default_rng(seed))
    names = sorted(set(languages))
    wanted = np.searchsorted(names, languages)
    rng = np.random.default_rng(seed)
    net = ByteConvNet.fresh(names, rng)
    windows, counts = to_windows(texts)
    windows = windows[np.cumsum(counts) - counts]
    params = [*net.tables, net.bias, net.out, net.out_bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step, steps = 0, max(1, epochs * -(-len(texts) // batch))
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), batch):
            rows = order[i:i + batch]
            part = windows[rows].copy()
            length = np.where(rng.random(len(rows)) < 0.5, rng.integers(4, WINDOW + 1, len(rows)), WINDOW)
            part[np.arange(WINDOW)[None] >= length[:, None]] = 0
            step += 1
            pace = rate * (1 - step / (steps + 1))
            for p, g, m, v in zip(params, net.gradients(part, wanted[rows]), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def training_windows(docs: DataFrame, text: str, language: str, key: str, per_language: int) -> DataFrame:
    """One stretch of text of about ``per_language`` documents of each language."""
    start = F.pmod(F.xxhash64(F.lit("window"), F.col(key)),
                   F.greatest(F.lit(1), F.length(text) - WINDOW)).cast("int") + 1
    rows = docs.select(key, language, text).where(F.col(text).rlike(r"\p{L}"))
    return (per_label_sample(rows, language, key, per_language)
            .select(F.substring(F.col(text), start, F.lit(WINDOW)).alias("text"), F.col(language).alias("language")))


def fit(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
        per_language: int = 3000) -> ByteConvNet:
    """Learn from labelled documents; rows without text or language are left out."""
    sample = training_windows(docs, text, language, key, per_language).toPandas()
    sample = sample.sort_values(["language", "text"])
    return train(sample["text"].tolist(), sample["language"].tolist())


def predict(net: ByteConvNet, text: str | Column) -> Column:
    """A struct of the text's language and its probability.

    A text that is null or has no letter is ``und`` with probability 1.
    """
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores, rows, size = [], [], [], 0
            for t in texts:
                rows.append(t or "")
                size += len(rows[-1])
                if size > 1 << 21:
                    _judge_rows(net, rows, names, scores)
                    rows, size = [], 0
            if rows:
                _judge_rows(net, rows, names, scores)
            yield pd.DataFrame({"language": names, "score": scores})

    judge.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    column = F.col(text) if isinstance(text, str) else text
    found = F.pandas_udf(judge, "language string, score double")(column)
    blank = F.struct(F.lit("und").alias("language"), F.lit(1.0).alias("score"))
    return F.when(F.coalesce(column.rlike(r"\p{L}"), F.lit(False)), found).otherwise(blank)


def _judge_rows(net: ByteConvNet, texts: list[str], names: list[str], scores: list[float]) -> None:
    windows, counts = to_windows(texts)
    sums = np.add.reduceat(net.log_probabilities(windows), np.cumsum(counts) - counts, axis=0)
    chances = np.exp(_log_softmax(sums / counts[:, None]))
    best = chances.argmax(1)
    names.extend(net.languages[i] for i in best)
    scores.extend(chances[np.arange(len(best)), best].clip(0, 1).astype(float).tolist())
