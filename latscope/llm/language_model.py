"""A gated recurrent language model that scores whole documents.

Words are runs of non-space characters with A-Z in lower case; every document
closes with an end token.  The most frequent ``VOCABULARY`` tokens of the
training documents are words of the network, dealt by frequency into classes
of ``CLASS`` words; a softmax over the classes and one within the class give a
word's probability.  All other words share one more class, in which a word's
probability follows its count in the training documents, so the model spreads
its probability over exactly the training words and one unseen word.

The network learns from all training documents by truncated backpropagation in
numpy.  They are dealt into ``ROUNDS`` parts: in each round, every task starts
from the same weights and learns from its own documents of one part, and the
weights of the tasks are averaged.  Scoring carries its state from window to
window, so a document of any length is read from start to end.  Word counts come from all training
documents: those of the most frequent words travel with the tasks, all others
are joined to the documents' remaining words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latscope.operators.materialize import stored

CLASS = 64
VOCABULARY = 64 * CLASS
FREQUENT = 50_000
STATE = 32
WINDOW = 32
LANES = 256
SCORED_LANES = 512
SCORED = 1 << 13  # tokens that are scored together
STREAM = 1 << 19  # tokens that are learned in one go
TASK = 1 << 20  # tokens that a task learns from at least, if there are as many
ROUNDS = 2
BLOCKS = 64
PART = 1 << 24
SHORT_RUN = 8
END = "\n"  # no word contains white space


def words_of(text: str | None) -> list[bytes]:
    """The words of one text; ``split_words`` finds the same for many at once."""
    return (text or "").encode("utf-8", "replace").lower().split()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one after the other, and the index of the text that each comes from."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, text = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    real = pc.greater(pc.binary_length(words), 0)  # white space at either end of a text leaves an empty word
    return words.filter(real), text[real.to_numpy(zero_copy_only=False)]


def numbered(texts: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The place in ``known`` of every token of the texts, -1 if it isn't there.

    Also returns the number of tokens of each text, whose last one is the end
    token at place 0, and the words that aren't known.
    """
    words, text = split_words(texts)
    place = pc.index_in(words, value_set=known.cast(words.type))
    found = np.zeros(len(words) + len(texts), int)
    found[np.arange(len(words)) + text] = place.fill_null(-1).to_numpy()
    return found, np.bincount(text, minlength=len(texts)) + 1, words.filter(place.is_null())


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PART`` bytes of text, or of a single longer one."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=int) // PART)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
            if start < end:
                yield batch.slice(start, end - start)


@dataclass
class RecurrentModel:
    """Ids below ``VOCABULARY`` are words in order of frequency; the next one is every other word."""

    inputs: np.ndarray        # id -> what a word adds to gate and candidate
    recurrent: np.ndarray     # state -> gate and candidate
    classes: np.ndarray       # state -> class
    class_bias: np.ndarray
    words: np.ndarray         # class, state -> word of the class
    word_bias: np.ndarray

    @classmethod
    def fresh(cls, counts: np.ndarray, others: float, rng: np.random.Generator) -> RecurrentModel:
        """A network that starts from the words' plain frequencies."""
        by_class = np.append(counts, np.zeros(-len(counts) % CLASS)).reshape(-1, CLASS)
        n = len(by_class)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        rare = np.where(np.arange(by_class.size).reshape(by_class.shape) < len(counts), 0, -30.0)
        return cls(draw(n * CLASS + 1, 2 * STATE), draw(STATE, 2 * STATE), draw(STATE, n + 1) * 0,
                   np.log(np.append(by_class.sum(1), others) + 1).astype(np.float32), draw(n, STATE, CLASS) * 0,
                   (np.log(by_class + 1) + rare).astype(np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.classes, self.class_bias, self.words, self.word_bias]

    @property
    def other(self) -> int:
        return len(self.words) * CLASS

    def run(self, previous: np.ndarray, state: np.ndarray,
            end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Read one window of (step, lane) ids; the state starts anew after an end token.

        Returns the state before and after each step, its gate and its candidate.
        """
        going = (previous != end)[:, :, None].astype(np.float32)
        # a gate is (1 + tanh(x / 2)) / 2, so that one tanh serves both
        halves, recurrent = np.array([0.5, 1], np.float32)[:, None, None], _halves(self.recurrent)
        both, recurrent = (_halves(self.inputs) * halves).take(previous, 1), recurrent * halves
        old, new = np.empty((2, *previous.shape, STATE), np.float32)
        for t in range(len(previous)):
            np.multiply(state, going[t], out=old[t])
            now = both[:, t]
            now += old[t] @ recurrent
            np.tanh(now, out=now)
            now[0] += 1
            now[0] *= 0.5
            state = np.subtract(now[1], old[t], out=new[t])
            state *= now[0]
            state += old[t]
        return old, new, both[0], both[1]

    def log_probabilities(self, states: np.ndarray, ids: np.ndarray, gradients: list | None = None) -> np.ndarray:
        """Log-probability of each id after each state.

        With ``gradients`` given, what the output layers want changed is added to that list.
        """
        order = np.argsort(ids.astype(np.uint16), kind="stable")  # words of a class lie side by side
        states, (at, place) = states[order], np.divmod(ids[order], CLASS)
        rows = np.arange(len(ids))
        share = states @ self.classes
        share += self.class_bias
        found, total = _exponents(share, at, self.classes, self.class_bias)
        ends = np.searchsorted(at, np.arange(len(self.words) + 1))
        parts = [(c, slice(ends[c], ends[c + 1])) for c in np.flatnonzero(np.diff(ends))]
        odds = np.empty((ends[-1], CLASS), np.float32)
        for c, part in parts:
            np.matmul(states[part], self.words[c], out=odds[part])
            odds[part] += self.word_bias[c]
        inside, whole = _exponents(odds, place[:ends[-1]], self.words, self.word_bias)
        found[:ends[-1]] += inside
        if gradients is not None:
            share /= total
            share[rows, at] -= 1
            odds /= whole
            odds[rows[:ends[-1]], place[:ends[-1]]] -= 1
            back = share @ self.classes.T
            word_grad, bias_grad = np.zeros_like(self.words), np.zeros_like(self.word_bias)
            for c, part in parts:
                back[part] += odds[part] @ self.words[c].T
                np.matmul(states[part].T, odds[part], out=word_grad[c])
                np.add.reduce(odds[part], 0, out=bias_grad[c])
            placed = np.empty_like(back)
            placed[order] = back
            gradients += [placed, states.T @ share, share.sum(0), word_grad, bias_grad]
        result = np.empty_like(found)
        result[order] = found
        return result

    def document_log_probabilities(self, documents: list[np.ndarray], end: int) -> np.ndarray:
        """Log-probability of each document (ids, the end token last), in natural logarithms."""
        sizes = np.array([len(d) for d in documents], dtype=int)
        total = np.zeros(len(documents))
        longest_first = np.argsort(-sizes, kind="stable")
        for i in range(0, len(documents), SCORED_LANES):
            lanes = longest_first[i:i + SCORED_LANES]
            state, start = np.zeros((len(lanes), STATE), np.float32), 0
            previous = np.full(len(lanes), end)
            while start < sizes[lanes[0]]:
                n = int(np.searchsorted(-sizes[lanes], -start))  # lanes not yet at their end
                steps = min(-(-SCORED // n), sizes[lanes[0]] - start)
                ids = np.full((n, steps), -1)
                for k, lane in enumerate(lanes[:n].tolist()):
                    part = documents[lane][start:start + steps]
                    ids[k, :len(part)] = part
                ids = ids.T.copy()
                _, states, _, _ = self.run(np.concatenate([previous[None, :n], ids[:-1]]), state[:n], end)
                state, previous = states[-1], ids[-1]
                real = ids >= 0
                found = np.zeros(ids.shape)
                found[real] = self.log_probabilities(states[real], ids[real])
                total[lanes[:n]] += found.sum(0)
                start += steps
        return total


def _halves(both: np.ndarray) -> np.ndarray:
    """The columns of gate and candidate, each in an array of its own."""
    return np.stack([both[:, :STATE], both[:, STATE:]])


def _exponents(scores: np.ndarray, chosen: np.ndarray, weights: np.ndarray,
               bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Raise e to each row's scores, in place; returns the log-probability of the chosen ones, and each row's total."""
    # no state is beyond 1, so this is how far a score can be from 0
    if (np.abs(weights).sum(-2) + np.abs(bias)).max() > 80:  # could overflow or vanish
        scores -= scores.max(1, keepdims=True)
    found = scores[np.arange(len(scores)), chosen]
    np.exp(scores, out=scores)
    total = scores @ np.ones((scores.shape[1], 1), np.float32)
    return found - np.log(total[:, 0]), total


def sums_of_runs(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of the rows from each start to the next; most runs are short."""
    sizes, total = np.diff(starts, append=len(rows)), rows[starts]
    for i in np.flatnonzero(sizes > SHORT_RUN):
        rows[starts[i]:starts[i] + sizes[i]].sum(0, out=total[i])
    for k in range(1, SHORT_RUN):
        some = np.flatnonzero((sizes > k) & (sizes <= SHORT_RUN))
        total[some] += rows[starts[some] + k]
    return total


def streams(documents: Iterator[np.ndarray], rng: np.random.Generator) -> Iterator[np.ndarray]:
    """The documents one after the other, in shuffled runs of about ``STREAM`` tokens."""
    held, size = [], 0
    for document in documents:
        held.append(document)
        size += len(document)
        if size >= STREAM:
            yield np.concatenate([held[i] for i in rng.permutation(len(held))])
            held, size = [], 0
    if held:
        yield np.concatenate([held[i] for i in rng.permutation(len(held))])


class Adam:
    """Adam for a list of weights; a gradient may name the only rows that it changes."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.first, self.second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]

    def update(self, gradients: list[np.ndarray], rows: list[np.ndarray | slice]) -> None:
        self.turn += 1
        rate, spread = self.rate / (1 - 0.9 ** self.turn), 1 / (1 - 0.99 ** self.turn)
        for w, g, first, second, at in zip(self.weights, gradients, self.first, self.second, rows):
            m, v = first[at], second[at]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            first[at], second[at] = m, v
            root = v * spread
            np.sqrt(root, out=root)
            root += 1e-7
            np.divide(m, root, out=root)
            root *= rate
            w[at] -= root


def gradients(model: RecurrentModel, previous: np.ndarray, ids: np.ndarray, state: np.ndarray,
              end: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Backpropagation through one window of (step, lane) ids.

    Returns the state after the window, the rows of ``inputs`` that the window
    touched, and the gradient of each weight, with only those rows for ``inputs``.
    The state starts anew after an end token.
    """
    old, new, gate, candidate = model.run(previous, state, end)
    outer: list[np.ndarray] = []
    model.log_probabilities(new.reshape(-1, STATE), ids.reshape(-1), outer)
    wanted = outer[0].reshape(new.shape)
    kept = 1 - gate
    slopes = np.empty((2, *gate.shape), np.float32)
    np.subtract(candidate, old, out=slopes[0])
    slopes[0] *= kept
    np.multiply(candidate, candidate, out=slopes[1])
    np.subtract(1, slopes[1], out=slopes[1])
    slopes *= gate
    going = (previous != end)[:, :, None].astype(np.float32)
    later, back = np.zeros_like(state), _halves(model.recurrent).transpose(0, 2, 1).copy()
    for t in reversed(range(len(ids))):
        later += wanted[t]
        now = slopes[:, t]
        now *= later
        later *= kept[t]
        for change in now @ back:
            later += change
        later *= going[t]
    slopes, before = slopes.reshape(2, -1, STATE), previous.reshape(-1).astype(np.uint16)
    order = np.argsort(before, kind="stable")
    before = before[order]
    starts = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
    return new[-1].copy(), before[starts].astype(int), [
        sums_of_runs(np.concatenate([s[order] for s in slopes], 1), starts),
        np.concatenate(old.reshape(-1, STATE).T @ slopes, 1), *outer[1:]]


def learn(model: RecurrentModel, documents: Iterator[np.ndarray], end: int, lanes: int = LANES, steps: int = WINDOW,
          rate: float = 0.03, seed: int = 11) -> int:
    """Truncated backpropagation over ``steps`` tokens, with Adam; returns the number of tokens.

    The documents follow each other in ``lanes`` parallel streams.  What
    doesn't fill the lanes is learned in shorter ones.
    """
    tokens, adam = 0, Adam(model.weights(), rate)
    for stream in streams(documents, np.random.default_rng(seed)):
        tokens += len(stream)
        whole, short = len(stream) // (lanes * steps) * lanes * steps, len(stream) // steps * steps
        for part in (stream[:whole].reshape(lanes, -1).T, stream[whole:short].reshape(-1, steps).T,
                     stream[short:].reshape(-1, 1)):
            width = part.shape[1]
            state, before = np.zeros((width, STATE), np.float32), np.full((1, width), end)
            for start in range(0, len(part) if width else 0, steps):
                ids = part[start:start + steps]
                state, rows, wanted = gradients(model, np.concatenate([before, ids[:-1]]), ids, state, end)
                before = ids[-1:]
                # every token weighs the same
                adam.update([g / np.float32(lanes * steps) for g in wanted], [rows] + [slice(None)] * (len(wanted) - 1))
    return tokens


def learn_everywhere(model: RecurrentModel, texts: DataFrame, known: pa.Array, inside: int, tokens: int) -> None:
    """Learn from all of ``texts`` (text) once, in Spark tasks; the model gets the mean of their weights."""
    shared = texts.sparkSession.sparkContext.broadcast((known, model))

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = shared.value
        own = RecurrentModel(*[w.copy() for w in start.weights()])

        def documents() -> Iterator[np.ndarray]:
            for batch in in_parts(batches):
                found, sizes, _ = numbered(batch["text"], known)
                ids = np.where((found < 0) | (found >= inside), own.other, found)
                yield from np.split(ids, np.cumsum(sizes)[:-1])

        n = learn(own, documents(), 0)
        if n:
            parts = np.array_split(np.concatenate([w.ravel() for w in own.weights()]), BLOCKS)
            yield pa.record_batch({"block": pa.array(range(BLOCKS), pa.int32()), "n": pa.array([n] * BLOCKS, pa.int64()),
                                   "part": pa.array([p.tobytes() for p in parts], pa.binary())})

    def mean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, sizes = {}, Counter()
        for batch in batches:
            for block, n, part in zip(batch["block"], batch["n"], batch["part"]):
                sums[block] = sums.get(block, 0) + n * np.frombuffer(part, np.float32).astype(float)
                sizes[block] += n
        yield pd.DataFrame({"block": list(sums), "part": [(v / sizes[k]).astype(np.float32).tobytes()
                                                          for k, v in sums.items()]})

    found = (texts.coalesce(max(1, tokens // TASK)).mapInArrow(learned, "block int, n long, part binary")
             .repartition("block").mapInPandas(mean, "block int, part binary").collect())
    if found:
        flat = np.frombuffer(b"".join(bytes(r["part"]) for r in sorted(found, key=lambda r: r["block"])), np.float32)
        for w in model.weights():
            w[...], flat = flat[:w.size].reshape(w.shape), flat[w.size:]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of ``texts`` (text), the end token of each included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = 0
        for batch in in_parts(batches):
            ends += len(batch)
            words, n = pc.value_counts(split_words(batch["text"])[0]).flatten()
            yield pa.record_batch({"word": words, "n": n})
        if ends:
            yield pa.record_batch({"word": [END], "n": [ends]})

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, learn_from: str, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Score every document with a model learned from those where ``learn_from`` is true.

    Returns doc_id, ``learn_from``,
    n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (log10 probability by smoothed word counts) and score (by the
    model).  A null text is empty.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(learn_from).alias("learn"), F.col(text).alias("text"))
    counts = stored(word_counts(rows.where("learn")), "word-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    frequent = counts.where(F.length("word") <= 100).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    frequent = sorted(frequent, key=lambda r: r["word"] != END)  # the end token is always id 0
    n = np.array([r["n"] for r in frequent] or [0], dtype=float)
    known = pa.array([r["word"] for r in frequent] or [END])
    inside = min(VOCABULARY, len(n))
    rest_tokens, rest_words = size["tokens"] - n[:inside].sum(), max(0, size["words"] - inside)
    other = -(-inside // CLASS) * CLASS

    model = RecurrentModel.fresh(n[:inside], rest_tokens, np.random.default_rng(11))
    for k in range(ROUNDS):
        part = rows.where(F.col("learn") & (F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == k))
        learn_everywhere(model, part.select("text"), known, inside, size["tokens"] // ROUNDS)
    shared = docs.sparkSession.sparkContext.broadcast((known, np.append(np.log10(n + 1), 0), model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs, model = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in in_parts(batches):
            found, sizes, unknown = numbered(batch["text"], known)
            text, ids = np.repeat(np.arange(len(batch)), sizes), np.where((found < 0) | (found >= inside), other, found)

            def added_up(values: np.ndarray) -> np.ndarray:
                return np.bincount(text, values, len(batch))

            seen = added_up(found >= 0).astype(int)
            rare = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes - seen)).astype(np.int32), unknown)
            network = model.document_log_probabilities(np.split(ids, np.cumsum(sizes)[:-1]), 0) / np.log(10)
            yield pa.record_batch({
                "row": np.arange(row, row + len(batch)), "n_tokens": sizes, "seen": seen,
                "logs": added_up(logs[found]), "other_logs": added_up(logs[found] * (found >= inside)),
                "others": added_up(ids == other).astype(int), "rare": rare, "network": network,
                "doc_id": batch["doc_id"], "learn": batch["learn"]})
            row += len(batch)

    kind = rows.schema["doc_id"].dataType.simpleString()
    judged = stored(rows.mapInArrow(
        score, f"row long, n_tokens long, seen long, logs double, other_logs double, others long, "
               f"rare array<string>, network double, doc_id {kind}, learn boolean"), "judged")
    rare = (judged.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("rare_seen"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    every = float(np.log10(size["tokens"] + size["words"] + 1))
    among_others = float(np.log10(rest_tokens + rest_words + 1))
    zero = F.lit(0.0)
    return judged.drop("rare").join(rare, "row", "left").select(
        "doc_id", F.col("learn").alias(learn_from), "n_tokens",
        # the end of a text is known once there is a text to learn from
        F.when(F.lit(size["tokens"] > 0), F.col("seen") + F.coalesce("rare_seen", F.lit(0))).otherwise(0).alias("n_known"),
        F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", zero) - F.col("n_tokens") * every).alias("base_score"),
        (F.col("network") + F.col("other_logs") + F.coalesce("rare_logs", zero)
         - F.col("others") * among_others).alias("score"))
