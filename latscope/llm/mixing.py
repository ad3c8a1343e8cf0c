"""Mix sources to target weights, each cut at its exact budget of words.

Every document gets a hash-random key.  Within a source, documents stand in
the order of their keys, and prefix sums of their word counts tell where the
source's budget ends: documents before that point are taken, the one at that
point gives just the words still missing.  A source whose budget exceeds its
size is repeated as a whole first, and the rest is cut the same way.

The order is never sorted as a whole.  Keys fall into 2^``BIN_BITS`` equal ranges;
sums per source and range locate the range that holds the cut, and only the
documents of that one range per source are sorted.  Since the cut is a key,
every document then tells by itself how often it is taken, and texts are
never shuffled.  All of it runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latscope.llm.samples import unused
from latscope.operators.materialize import stored

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
#: Cuts of so many sources take a few megabytes; more are joined by a shuffle.
FEW_SOURCES = 50_000
BIN_BITS = 16


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key(*identity: str | Column, seed: int = 0) -> Column:
    """A reproducible draw from 0 to 2^62 - 1 for a row's identity."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 2)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Target words of each source, from rows of (source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the words of all sources.  No target exceeds ``most_repeats`` times its
    source's size; what is left over goes to the other sources by weight.  In
    closed form: sources reach their bound in the order of size / weight, and
    the common share of the rest follows from the sums over the others.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"),
        (F.lit(float(most_repeats)) * F.col("source_size")).alias("bound"))
    first_full = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    before = first_full.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = weighed.withColumn("level", level)
    free = F.col("bound") > F.col("level") * F.col("weight")
    shared = levels.withColumn("level", F.min(F.when(free, F.struct(F.col("bound") / F.col("weight"), "level")))
                               .over(everything)["level"])
    return shared.select("source", "source_size", F.least(
        F.col("bound"), F.coalesce(F.col("level") * F.col("weight"), F.col("bound"))).alias("target"))


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's budget ends, from rows of (source, key, size).

    Returns (source, source_size, target, rounds, cut_key, cut_words, cut_size):
    all documents are taken ``rounds`` times, those with a key below
    ``cut_key`` once more, and those with that very key share ``cut_words`` in
    proportion to their part of ``cut_size``.
    """
    binned = sized.withColumn("bin", F.shiftright("key", 62 - BIN_BITS))
    budget = targets.select(
        F.col("source").alias("_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
        .cast("long").alias("rounds"))
    budget = budget.withColumn("rest", F.round("target").cast("long") - F.col("rounds") * F.col("source_size"))
    by_bin = binned.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    cut_bin = (by_bin.withColumn("end", F.sum("words").over(upto))
               .join(budget, F.col("source").eqNullSafe(F.col("_source")))
               .where((F.col("end") > F.col("rest")) & (F.col("end") - F.col("words") <= F.col("rest")))
               .select("_source", F.col("bin").alias("_bin"), "rest",
                       (F.col("end") - F.col("words")).alias("start")))
    by_key = (binned.join(cut_bin, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bin") == F.col("_bin")))
              .groupBy("source", "key").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"),
                                            F.first("start").alias("start")))
    upto = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    cut = (by_key.withColumn("end", F.col("start") + F.sum("words").over(upto))
           .where((F.col("end") > F.col("rest")) & (F.col("end") - F.col("words") <= F.col("rest")))
           .select(F.col("source").alias("_cut_source"), F.col("key").alias("cut_key"),
                   (F.col("rest") - F.col("end") + F.col("words")).alias("cut_words"),
                   F.col("words").alias("cut_size")))
    return (budget.join(cut, F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
            .select(F.col("_source").alias("source"), "source_size", "target", "rounds",
                    "cut_key", "cut_words", "cut_size"))


def taken_words() -> Column:
    """Words taken of a document, repeats counted, from its row joined with the cut."""
    at_cut = F.floor(F.col("cut_words") * F.col("size") / F.col("cut_size")).cast("long")
    return (F.col("rounds") * F.col("size") + F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), at_cut).otherwise(F.lit(0)))


def sized_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                    seed: int = 0) -> DataFrame:
    """(doc_id, source, key, size) of each document, without its text."""
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                       random_key(F.col(doc_id), F.col(text), seed=seed).alias("key"),
                       word_count(text).alias("size"))


def plan_mix(sized: DataFrame) -> DataFrame:
    """The cuts of all sources, one row each."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return source_cuts(sized, source_targets(sizes))


def _sent_to_tasks(cuts: DataFrame) -> DataFrame:
    """Cuts to join documents with: broadcast if they are few, so that a hot source stays where it lies."""
    return F.broadcast(cuts) if cuts.count() <= FEW_SOURCES else cuts


def mix_report(docs: DataFrame, **columns) -> DataFrame:
    """How many words the mix takes of each document.

    Rows that agree in id and text have the same key and share what their key
    takes.  Documents without words are never taken.  Returns doc_id, source,
    size, source_size, target and taken.
    """
    sized = stored(sized_documents(docs, **columns), "mix-sizes")
    cuts = _sent_to_tasks(stored(plan_mix(sized), "mix-plan").withColumnRenamed("source", "_source"))
    return (sized.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target", taken_words().alias("taken")))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        seed: int = 0) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    A document taken more than once gives that many rows.  The document at a
    source's cut gives its first words only, up to the exact budget.
    """
    sized = stored(sized_documents(docs, doc_id, text, source, seed), "mix-sizes")
    plan = stored(plan_mix(sized), "mix-plan")
    inner = {c: unused(docs, c) for c in ("mix_source", "mix_size", "mix_key", "mix_words")}
    cuts = _sent_to_tasks(plan.select(F.struct("*").alias(inner["mix_source"])))
    rows = docs.withColumns({inner["mix_key"]: random_key(F.col(doc_id), F.col(text), seed=seed),
                             inner["mix_size"]: word_count(text)})
    cut, key, size = F.col(inner["mix_source"]), F.col(inner["mix_key"]), F.col(inner["mix_size"])
    last = (F.when(key < cut["cut_key"], size)
            .when(key == cut["cut_key"], F.floor(cut["cut_words"] * size / cut["cut_size"])).otherwise(0))
    copies = F.concat(F.when(cut["rounds"] > 0, F.array_repeat(size, cut["rounds"].cast("int")))
                      .otherwise(F.array().cast("array<bigint>")), F.array(last.cast("bigint")))
    words = F.col(inner["mix_words"])
    first_words = F.array_join(F.slice(F.split(F.col(text), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"),
                                       F.lit(1), words.cast("int")), "")
    return (rows.join(cuts, F.col(source).eqNullSafe(cut["source"]))
            .withColumn(inner["mix_words"], F.explode(F.filter(copies, lambda n: n > 0)))
            .withColumn(text, F.when(words < size, first_words).otherwise(F.col(text)))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
