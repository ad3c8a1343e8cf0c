"""Classes of near-duplicate documents, by order MinHash and alignment.

Two texts are near duplicates when an alignment that keeps the order matches
80 % of their words:

    matched / (words of a + words of b - matched) >= 0.8

Candidates come from order MinHash over five-word shingles, each labelled with
how often it has occurred before: each of ``SKETCHES`` hash functions picks the
``MINIMA`` least labelled shingles and keeps them in text order; texts
with the same picks in the same order share a bucket.  All members of a bucket
are first compared with one centre, the member whose buckets are largest
overall, which is the text that the others were edited from if it is there.
That joins large groups without listing their pairs.  Then every pair of a
bucket that is still in two components is looked at: word counts rule out
most pairs that cannot be similar enough, and the others are aligned.  So all
near duplicates that share a bucket end up linked.  Classes are the connected
components of the verified links.

Equal texts are one text throughout, so copies cost nothing beyond one row
each.  A null text is nobody's copy and forms a class of its own row.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latscope.llm.components import components
from latscope.llm.samples import unused
from latscope.operators.materialize import stored

WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
MINIMA = 3
#: How many sketches give the buckets of each round of comparison with centres.
#: The first sketches join the large groups, so that few of their members are left for the others.
ROUNDS = (1, 4, SKETCHES)
#: Words are counted in so many cells.
CELLS = 1024
#: Buckets are compared in blocks of about so many members.
BLOCK = 256
#: Words of a text that are aligned at once.
PART = 8192
_CELLS = 1 << 21
_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, SKETCHES, dtype=np.uint64)
_ODD, _ODD2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * _ODD
    x ^= x >> _SHIFT
    x *= _ODD2
    x ^= x >> _SHIFT
    return x


def hashed_words(text: str) -> np.ndarray:
    """Hashes of the text's words, whatever their case."""
    words = np.array(text.lower().split(), dtype=object)
    return pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)


def labelled(found: np.ndarray) -> np.ndarray:
    """The hashes with a new one for every repeat, so that each occurs once."""
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[:len(found)]
    if new.all():
        return found
    at = np.arange(len(found))
    occurrence = np.empty(len(found), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(occurrence > 0, _mix(found + occurrence), found)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the labelled shingles in order; fewer than five words are one shingle."""
    words = words if len(words) else np.zeros(1, np.uint64)
    width = min(WORDS, len(words))
    found = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        found = _mix(found + words[k:k + len(found)])
    return labelled(found)


def sketch(found: np.ndarray) -> np.ndarray:
    """One key for each hash function: its least shingles, in text order."""
    least, keys = min(MINIMA, len(found)), []
    step = max(1, _CELLS // len(found))
    for i in range(0, SKETCHES, step):
        drawn = _mix(found[None] ^ _SEEDS[i:i + step, None])
        at = np.argpartition(drawn, least - 1, axis=1)[:, :least] if least < len(found) else \
            np.tile(np.arange(least), (len(drawn), 1))
        picked = found[np.sort(at, axis=1)]
        key = np.zeros(len(picked), np.uint64)
        for k in range(least):
            key = _mix(key + picked[:, k])
        keys.append(key)
    return np.concatenate(keys).view(np.int64)


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence.

    Every bit of ``free`` is a place of ``a`` that is not matched yet; one
    addition moves all matches of a word of ``b`` at once.  Long texts are cut
    into parts, and what an addition carries over goes into the next part.
    """
    carried, found = [0] * len(b), 0
    for start in range(0, len(a), PART):
        part, places = a[start:start + PART], {}
        for i, word in enumerate(part):
            places[word] = places.get(word, 0) | 1 << i
        whole = free = (1 << len(part)) - 1
        for j, word in enumerate(b):
            hit = free & places.get(word, 0)
            total = free + hit + carried[j]
            carried[j] = total >> len(part)
            free = total & whole | free - hit
        found += len(part) - free.bit_count()
    return found


def rising(chain: np.ndarray) -> np.ndarray:
    """Places of a longest rising part of ``chain``."""
    if (np.diff(chain) > 0).all():
        return np.arange(len(chain))
    tails, last, before = [], [], np.full(len(chain), -1)
    for i, x in enumerate(chain.tolist()):
        k = bisect_left(tails, x)
        before[i] = last[k - 1] if k else -1
        tails[k:k + 1], last[k:k + 1] = [x], [i]
    found, i = [], last[-1]
    while i >= 0:
        found.append(i)
        i = before[i]
    return np.array(found[::-1])


@dataclass
class Text:
    """What an alignment needs of a text."""

    words: np.ndarray
    once: np.ndarray      # labelled words
    shingles: np.ndarray

    @classmethod
    def of(cls, text: str) -> Text:
        words = hashed_words(text)
        return cls(words, labelled(words), shingles(words))


def alignment(a: Text, b: Text, similarity: float = SIMILARITY) -> float:
    """Share of words matched by an order-keeping alignment, or 0 if it is below ``similarity``.

    Texts that are similar enough are never further out of step than a ninth
    of their joint length, so only shingles within that band are matched.  The
    longest rising chain of them holds the alignment; the words between two
    links of the chain are aligned with each other.  Texts without words are equal.
    """
    size_a, size_b = len(a.words), len(b.words)
    least = similarity / (1 + similarity) * (size_a + size_b) - 1e-6  # words that must be matched
    if min(size_a, size_b) < least or len(np.intersect1d(a.once, b.once, assume_unique=True)) < least:
        return 0.0
    if not size_a:
        return 1.0
    _, at_a, at_b = np.intersect1d(a.shingles, b.shingles, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= size_a + size_b - 2 * least + 1
    order = np.argsort(at_a[near])
    at_a, at_b = at_a[near][order], at_b[near][order]
    if len(at_a):
        chain = rising(at_b)
        at_a, at_b = at_a[chain], at_b[chain]
    from_a, from_b = np.append(0, at_a + 1), np.append(0, at_b + 1)
    gap_a, gap_b = np.append(at_a, size_a) - from_a, np.append(at_b, size_b) - from_b
    matched = len(at_a)
    if matched + np.minimum(gap_a, gap_b).sum() < least:
        return 0.0
    for k in np.flatnonzero((gap_a > 0) & (gap_b > 0)):
        matched += common_words(a.words[from_a[k]:from_a[k] + gap_a[k]].tolist(),
                                b.words[from_b[k]:from_b[k] + gap_b[k]].tolist())
    return matched / (size_a + size_b - matched) if matched >= least else 0.0


def text_id(text: str):
    return F.md5(F.col(text))


def sketches(texts: DataFrame) -> DataFrame:
    """(id, keys) of each distinct text, from rows of (id, text)."""
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "keys": [sketch(shingles(hashed_words(t))) for t in batch["text"]]})

    return texts.mapInPandas(keys, "id string, keys array<long>")


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = lru_cache(maxsize=64)(Text.of)  # a centre comes again and again
        for batch in batches:
            close = [alignment(Text.of(a), kept(b)) > 0 for a, b in zip(batch["text_a"], batch["text_b"])]
            yield batch.loc[close, ["a", "b"]]

    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .mapInPandas(check, "a string, b string"))


def _centre_pairs(members: DataFrame, *bucket: str) -> DataFrame:
    """Each member of a bucket with the bucket's centre.

    ``members`` has id, root (of the component so far), standing and the
    bucket's columns.  Members that already belong with the centre are left out.
    """
    centre = members.groupBy(*bucket).agg(F.max(F.struct("standing", "id", "root")).alias("centre"))
    return (members.join(centre, list(bucket))
            .where(F.col("root") != F.col("centre.root"))
            .select(F.col("id").alias("a"), F.col("centre.id").alias("b")))


def profiles(texts: DataFrame) -> DataFrame:
    """(id, length, profile) of each text: its number of words, and how many fall into each of ``CELLS`` cells."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [labelled(hashed_words(t)) for t in batch["text"]]
            cells = [np.bincount((f % np.uint64(CELLS)).astype(int), minlength=CELLS) for f in found]
            yield pd.DataFrame({"id": batch["id"], "length": [len(f) for f in found],
                                "profile": [np.minimum(c, 255).astype(np.uint8).tobytes() for c in cells]})

    return texts.mapInPandas(count, "id string, length long, profile binary")


def _possible_pairs(block: pd.DataFrame) -> pd.DataFrame:
    """Pairs of different components in a block whose word counts allow them to be similar enough.

    Similar texts have at most a ninth of their joint words unmatched, and
    the profiles differ by no more than the unmatched words.
    """
    ids, roots, lengths = (block[c].to_numpy() for c in ("id", "root", "length"))
    counts = np.frombuffer(b"".join(block["profile"]), np.uint8).reshape(-1, CELLS).astype(np.int16)
    left = np.flatnonzero(block["slot"] == block["low"])
    right = np.flatnonzero(block["slot"] == block["high"])
    a, b = [], []
    for i in left:
        most = (1 - SIMILARITY) / (1 + SIMILARITY) * (lengths[i] + lengths[right]) + 1e-6
        at = np.abs(lengths[right] - lengths[i]) <= most
        at &= roots[right] != roots[i]
        others, most = right[at], most[at]
        others = others[np.abs(counts[others] - counts[i]).sum(1) <= most]
        a += [ids[i]] * len(others)
        b += list(ids[others])
    pairs = pd.DataFrame({"a": a, "b": b}, dtype=object)
    return pd.DataFrame({"a": pairs.min(axis=1), "b": pairs.max(axis=1)}, dtype=object).drop_duplicates()


def _open_pairs(members: DataFrame, bodies: DataFrame) -> DataFrame:
    """All pairs (a, b) of a bucket that are in two components and may be similar enough.

    Large buckets are cut into slots, and every two slots are compared in a
    task of their own.  In a bucket of two, one is the centre of the other.
    """
    still_open = (members.groupBy("hash", "key")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("least"), F.max("root").alias("most"))
                  .where("n > 2 and least < most")
                  .select("hash", "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("slots")))
    placed = members.select("id", "hash", "key", "root").join(still_open, ["hash", "key"])
    counted = profiles(bodies.join(placed.select("id").distinct(), "id", "left_semi"))
    slot, other = F.pmod(F.xxhash64("id"), F.col("slots")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("slots") - 1))
    return (placed.withColumn("slot", slot).withColumn("other", other)
            .withColumns({"low": F.least("slot", "other"), "high": F.greatest("slot", "other")})
            .join(counted, "id")
            .groupBy("hash", "key", "low", "high").applyInPandas(_possible_pairs, "a string, b string").distinct())


def similar_links(texts: DataFrame) -> DataFrame:
    """Verified links (a, b) that connect all near duplicates among (id, text)."""
    # Copies of a text are dropped where they lie; the keys of the others follow the text's id.
    keyed = stored(sketches(texts).distinct(), "sketches")
    flat = keyed.select("id", F.posexplode("keys").alias("hash", "key"))
    sizes = flat.groupBy("hash", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = flat.join(sizes, ["hash", "key"])
    standing = shared.groupBy("id").agg(F.sum("n").alias("standing"))
    members = stored(shared.join(standing, "id").select("id", "hash", "key", "standing"), "buckets")
    concerned = members.select("id").distinct()
    bodies = stored(texts.join(concerned, "id", "left_semi").groupBy("id").agg(F.first("text").alias("text")), "texts")

    def rooted(links: DataFrame) -> DataFrame:
        return (members.join(components(links).toDF("id", "found"), "id", "left")
                .withColumn("root", F.coalesce("found", "id")).drop("found"))

    links, tried = None, None
    for sketches_used in ROUNDS:
        placed = members.withColumn("root", F.col("id")) if links is None else rooted(links)
        pairs = _centre_pairs(placed.where(F.col("hash") < sketches_used), "hash", "key").distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "candidates")
        new = stored(verified(pairs, bodies), "links")
        links = new if links is None else links.union(new)
        tried = pairs if tried is None else tried.union(pairs)
    met = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = stored(_open_pairs(rooted(links), bodies).join(met, ["a", "b"], "left_anti"), "candidates")
    return links.union(stored(verified(rest, bodies), "links"))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each distinct (text, document id), with its class.

    ``class_id`` is the least document id of the class, ``copies`` the number
    of rows with this id and text, and ``keeper`` marks the one row that stands
    for its class.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_id(text).alias("id"), F.col(text).alias("text"))
    roots = components(similar_links(rows.where(F.col("text").isNotNull()).select("id", "text")))
    each = (rows.groupBy("doc_id", "id").agg(F.count(F.lit(1)).alias("copies"))
            .join(roots.toDF("id", "root"), "id", "left")
            .withColumn("root", F.coalesce("root", "id", F.concat(F.lit("null "), F.col("doc_id").cast("string")),
                                           F.lit("null"))))
    each = stored(each, "classes")
    first = each.groupBy("root").agg(F.min(F.struct("doc_id", "id")).alias("first"))
    return (each.join(first, "root")
            .select("doc_id", F.col("id").alias("text_id"), F.col("first.doc_id").alias("class_id"), "copies",
                    (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                     & F.col("id").eqNullSafe(F.col("first.id"))).alias("keeper")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stand for their class, one of each class.

    Null texts stay, one for each document id.
    """
    classes = stored(near_duplicate_classes(docs, doc_id, text).where("keeper"), "keepers")
    keep_id, keep_text, copies = (unused(docs, c) for c in ("keep_id", "keep_text", "copies"))
    keepers = classes.select(F.col("doc_id").alias(keep_id), F.col("text_id").alias(keep_text),
                             F.col("copies").alias(copies))
    kept = docs.join(keepers, F.col(doc_id).eqNullSafe(F.col(keep_id))
                     & text_id(text).eqNullSafe(F.col(keep_text)))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    single = kept.where(F.col(copies) == 1).select(*columns)
    repeated = kept.where(F.col(copies) > 1).dropDuplicates([keep_id, keep_text]).select(*columns)
    return single.union(repeated)
