"""Exact and approximate percentiles per group.

Spark's built-in ``percentile`` keeps a value -> count map per group and merges
all of a group's maps in one task.  Latencies are nearly all distinct, so for a
busy endpoint that map is as large as the endpoint's traffic.  The exact
operator here never holds a group in one task:

1. Values fall into coarse bins, a few hundred for each factor e.  One ordinary
   aggregation counts each (group, bin) and keeps its lowest and highest value,
   so a busy endpoint costs one partial row per bin and map task.
2. Running counts over a group's bins (a few thousand at most) tell which bins hold
   the ranks floor(p(n-1)) and ceil(p(n-1)) of a percentile.  The first and
   last value of a bin are known; small groups need nothing more.
3. Only rows in the other bins with a wanted rank are looked at again.  They are counted
   by value, so one value repeated by the million is one row, and ranked within their bin.

There is no sample and nothing is written in between.  The interpolation is the
one Spark's ``percentile`` uses, so the results are bit-for-bit equal to it.

Approximate percentiles use ``percentile_approx``: a mergeable sketch per group
whose size depends on the accuracy, not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bins for each factor e between values; a value's neighbours in its bin are within 0.4 % of it.
BINS = 256


def value_bin(name: str) -> Column:
    """The coarse bin of a finite value; bins are in the order of their values."""
    value = F.col(name)
    return F.signum(value) * F.floor(F.log1p(F.abs(value)) * BINS)


def _ranks(n: Column, p: float) -> tuple[Column, Column]:
    """The ranks, from 0, between which a percentile of n values lies."""
    position = (n - 1).cast("double") * F.lit(float(p))
    return F.floor(position), F.ceil(position)


def interpolate(n: Column, p: float, low: Column, high: Column) -> Column:
    """Linear interpolation between the values at floor and ceil of p(n-1)."""
    pos = (n - 1).cast("double") * F.lit(float(p))
    lower = F.floor(pos)
    higher = F.ceil(pos)
    mixed = (higher - pos) * low + (pos - lower) * high
    return F.when((higher == lower) | (low == high), low).otherwise(mixed)


def ranked_percentile(value: str, rank: str, n: str, p: float) -> Column:
    """An aggregate: the exact percentile of a group whose ``n`` values are ranked from 0 in ascending order."""
    low, high = (F.max(F.when(F.col(rank) == r, F.col(value))) for r in _ranks(F.col(n), p))
    return interpolate(F.max(n), p, low, high)


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      fractions: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact percentiles of ``value`` per ``keys`` group, skew-safe.

    Rows with a NULL value or key are ignored; a group with no value gives no row.
    Values must be finite.  Returns ``keys``, ``n`` (values counted) and one
    column per name.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(value).alias("_v")).dropna().withColumn("_bin", value_bin("_v"))
    bins = rows.groupBy(*keys, "_bin").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    group = Window.partitionBy(*keys)
    bins = (bins.withColumn("_start", F.sum("_cnt").over(group.orderBy("_bin")) - F.col("_cnt"))
            .withColumn("_n", F.sum("_cnt").over(group)))

    # One column for the value at each wanted rank.  A bin knows its first and its last value.
    ranks = {f"_x{i}_{k}": rank for i, p in enumerate(fractions) for k, rank in enumerate(_ranks(F.col("_n"), p))}
    first, last = F.col("_start"), F.col("_start") + F.col("_cnt") - 1
    known = [F.when(r == first, F.col("_low")).when((r == last) | ((r > first) & (r < last) & (F.col("_low") == F.col("_high"))),
                                                    F.col("_high")).alias(name) for name, r in ranks.items()]
    points = bins.select(*keys, "_cnt", *known).groupBy(*keys).agg(
        F.sum("_cnt").alias("n"), *[F.max(name).alias(name) for name in ranks])

    inner = reduce(Column.__or__, [(r > first) & (r < last) for r in ranks.values()])
    crowded = bins.where(inner & (F.col("_low") < F.col("_high"))).select(*keys, "_bin", "_start", "_n")
    values = (rows.join(crowded, [*keys, "_bin"])
              .groupBy(*keys, "_bin", "_v")
              .agg(F.count(F.lit(1)).alias("_cnt"), F.first("_start").alias("_start"), F.first("_n").alias("_n")))
    end = F.col("_start") + F.sum("_cnt").over(Window.partitionBy(*keys, "_bin").orderBy("_v"))
    found = values.withColumn("_end", end).groupBy(*keys).agg(
        *[F.max(F.when((r < F.col("_end")) & (r >= F.col("_end") - F.col("_cnt")), F.col("_v"))).alias(f"{name}_in")
          for name, r in ranks.items()])

    both = points.join(found, keys, "left")
    picked = [interpolate(F.col("n"), p, *[F.coalesce(f"_x{i}_{k}", f"_x{i}_{k}_in") for k in (0, 1)]).alias(name)
              for i, (p, name) in enumerate(zip(fractions, names))]
    return both.select(*keys, "n", *picked)


def approx_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                       fractions: Sequence[float], names: Sequence[str],
                       accuracy: int = 1000) -> DataFrame:
    """Approximate percentiles per group with ``percentile_approx``.

    The rank of each returned value is within about n / accuracy of the exact
    rank.  Each group keeps a sketch of bounded size, merged across partial
    aggregates, so a hot group costs no more memory than a quiet one.
    Returns ``keys``, ``n`` and one column per name.
    """
    keys = list(keys)
    v = F.col(value)
    approx = F.percentile_approx(v, [float(p) for p in fractions], accuracy)
    agg = (df.where(v.isNotNull()).groupBy(*keys)
           .agg(F.count(v).alias("n"), approx.alias("_q")))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


#: Size of the stored sketches; the rank of a returned value is off by about 0.4 % of the values.
SKETCH_K = 800


def latency_sketches(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """A mergeable quantile sketch of each group's values: ``keys`` and ``sketch``."""
    return df.groupBy(*keys).agg(F.kll_sketch_agg_double(value, SKETCH_K).alias("sketch"))


def sketched_percentiles(sketches: DataFrame, keys: Sequence[str], fractions: Sequence[float],
                         names: Sequence[str]) -> DataFrame:
    """Approximate percentiles of all values whose sketches share ``keys``.

    Returns ``keys``, ``n`` (values counted, exact) and one column per name.
    """
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_double("sketch", SKETCH_K).alias("_sketch"))
    return merged.select(*keys, F.kll_sketch_get_n_double("_sketch").alias("n"), *[
        F.kll_sketch_get_quantile_double("_sketch", F.lit(float(p))).alias(name) for p, name in zip(fractions, names)])
