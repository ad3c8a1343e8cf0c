"""Toxic documents and their toxic sentences, by multiple-instance learning.

Only whole documents carry labels.  A document is a bag of sentences, each
with its own probability of being toxic, and the document is toxic unless all
its sentences are clean (noisy-or).  Training therefore finds by itself which
sentences make a document toxic, and scoring can point at them.  A sentence
without evidence adds nothing, so long clean documents don't add up to toxic
ones; what a document scores without any evidence is learned once for all.

A sentence's score adds up the weights of its distinct words.  A word's weight
is that of the word itself plus those of its first four and five letters, so
that unseen forms of a known stem count too.  Only features whose share among
toxic and clean training documents differs beyond chance get a weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, expm1, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latscope.llm.samples import per_label_sample

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
RESULT = "score double, sentences array<struct<start: int, length: int, score: double>>"


def features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in (4, 5) if len(word) >= n)]


class WordWeights(dict):
    """Weights of words, worked out on first sight and kept while there is room."""

    ROOM = 300_000

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= self.ROOM:
            self.clear()
        total = self[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return total


#: The log-odds of a sentence without evidence.
PLAIN = -8.0
_PLAIN_RISK = float(np.logaddexp(0.0, PLAIN))


@dataclass
class SentenceModel:
    weights: dict[str, float]
    leak: float  # -log of the chance that a document without evidence is clean

    def score(self, text: str | None, words: WordWeights) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability, and the sentences that are likelier toxic than not."""
        risk, found = self.leak, []
        for m in SENTENCE.finditer(text or " "):
            z = PLAIN + sum(map(words.__getitem__, set(WORD.findall(m[0].lower()))))
            if z > PLAIN:
                risk += (log1p(exp(z)) if z < 30 else z) - _PLAIN_RISK
            if z >= 0:
                found.append((m.start(), m.end() - m.start(), 1 / (1 + exp(-z))))
        return -expm1(-risk), found


def train(texts: list[str], toxic: list[int], stands_for: list[float] | None = None, least: int = 3,
          steps: int = 300, rate: float = 0.2, decay: float = 1e-4) -> SentenceModel:
    """Fit the sentence weights to document labels by gradient descent.

    Without both labels there is nothing to tell apart, and every text then
    scores as clean or toxic as the one label that there is.
    """
    labels = np.array(toxic, dtype=float)
    if len(labels) == 0 or labels.min() == labels.max():
        return SentenceModel({}, 5.0 if len(labels) and labels[0] else 0.001)
    bags = [[set(WORD.findall(s.lower())) for s in SENTENCE.findall(t) or [" "]] for t in texts]
    seen = [Counter(), Counter()]
    for bag, y in zip(bags, toxic):
        seen[y].update({f for words in bag for w in words for f in features(w)})
    n1, n0 = labels.sum(), (1 - labels).sum()
    index: dict[str, int] = {}
    for f in sorted(seen[1] | seen[0]):
        a, b = seen[1][f], seen[0][f]
        share = (a + b + 1) / (n1 + n0 + 2)
        if a + b >= least and abs(a / n1 - b / n0) >= 4 * np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0)):
            index[f] = len(index)
    sentence_doc, at, column = [], [], []
    for d, bag in enumerate(bags):
        for words in bag:
            hits = [index[f] for w in words for f in features(w) if f in index]
            at.extend([len(sentence_doc)] * len(hits))
            column.extend(hits)
            sentence_doc.append(d)
    doc, at, column = np.array(sentence_doc), np.array(at, dtype=int), np.array(column, dtype=int)
    share = np.ones(len(labels)) if stands_for is None else np.array(stands_for, dtype=float)
    share = share / share.sum()
    w = np.zeros(len(index) + 1)
    w[-1] = -5.0
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = PLAIN + np.bincount(at, w[column], len(doc))
        risk = np.logaddexp(0, w[-1]) + np.bincount(doc, np.maximum(np.logaddexp(0, z) - _PLAIN_RISK, 0), len(labels))
        by_doc = np.where(labels == 1, -1 / np.expm1(np.clip(risk, 1e-6, 500)), 1.0) * share
        by_sentence = by_doc[doc] / (1 + np.exp(-z))
        g = np.append(np.bincount(column, by_sentence[at], len(index)), by_doc.sum() / (1 + np.exp(-w[-1])))
        g[:-1] += decay * w[:-1]
        first += 0.1 * (g - first)
        second += 0.01 * (g * g - second)
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    return SentenceModel({f: float(w[i]) for f, i in index.items()}, float(np.logaddexp(0, w[-1])))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", toxic: str = "toxic",
        per_label: int = 2000, longest: int = 50_000) -> SentenceModel:
    """Learn from labelled documents.

    At most about ``per_label`` documents of either label are used, none longer
    than ``longest`` characters; rows without text or label teach nothing.
    """
    known = (labels.where(F.col(toxic).isin(0, 1)).groupBy(F.col(key).alias("_key"))
             .agg(F.max(F.col(toxic).cast("int")).alias("toxic")))
    short = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).where(F.length(text) <= longest)
    sample = per_label_sample(known, "toxic", "_key", per_label)
    # The sample has a row for each of about 2 * per_label documents, whatever the corpus.
    rows = short.join(F.broadcast(sample), "_key").select("text", "toxic", "stands_for").toPandas()
    rows = rows.sort_values(["toxic", "text"])
    return train(rows["text"].tolist(), rows["toxic"].tolist(), rows["stands_for"].tolist())


def judge(model: SentenceModel, text: str | Column) -> Column:
    """A struct of the document's score and its toxic sentences.

    ``sentences`` holds start (from 0) and length in characters, and the score
    of each sentence that scores 0.5 or more.  A null text is judged as empty.
    """
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = WordWeights(model.weights)
        for texts in batches:
            rows = [model.score(t, words) for t in texts]
            yield pd.DataFrame({"score": [r[0] for r in rows],
                                "sentences": [[{"start": a, "length": n, "score": s} for a, n, s in r[1]]
                                              for r in rows]})

    scored.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(scored, RESULT)(F.col(text) if isinstance(text, str) else text)
