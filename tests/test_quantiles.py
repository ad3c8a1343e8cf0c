"""The skew-safe exact percentile equals Spark's percentile; the approximate one keeps its rank bound."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from latscope.operators.quantiles import approx_percentiles, exact_percentiles
from rowcompare import diff_rows


def _skewed(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(20000):  # one hot group with about half the rows, many ties
        rows.append(("hot", float(rnd.choice([rnd.randint(0, 50), rnd.random() * 1e6]))))
    for g in range(300):
        for _ in range(rnd.randint(1, 12)):
            rows.append((f"g{g:03d}", float(rnd.randint(0, 3_000_000))))
    rows.append(("nulls", None))
    rows.append(("one", 42.0))
    return spark.createDataFrame(rows, "k string, v double")


def test_exact_percentiles_equal_builtin_even_when_a_group_spans_partitions(spark):
    df = _skewed(spark)
    fr = [0.0, 0.25, 0.5, 0.7, 0.9, 0.95, 1.0]
    names = [f"q{i}" for i in range(len(fr))]
    got = exact_percentiles(df, ["k"], "v", fr, names)
    ref = (df.where("v is not null").groupBy("k")
           .agg(F.count("v").alias("n"), F.percentile("v", fr).alias("q"))
           .select("k", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)]))
    assert diff_rows(got.collect(), ref.collect(), rel=0.0) == []
    assert got.where("k = 'nulls'").count() == 0


def test_exact_percentiles_single_value(spark):
    df = spark.createDataFrame([("a", 5.0)], "k string, v double")
    row = exact_percentiles(df, ["k"], "v", [0.5, 0.95], ["a", "b"]).collect()[0]
    assert (row["n"], row["a"], row["b"]) == (1, 5.0, 5.0)


def test_one_value_repeated_in_a_hot_group(spark):
    """Half a million equal latencies among others of their bin, with negative values and zeros."""
    hot = spark.range(500_000).select(F.lit("hot").alias("k"), F.lit(30_000_000.0).alias("v"))
    near = spark.range(100_000).select(F.lit("hot").alias("k"), (30_000_000.0 + F.col("id") % 977 - 400).alias("v"))
    low = spark.range(999).select(F.lit("low").alias("k"), (F.col("id") % 7 - 3.0).alias("v"))
    df = hot.unionByName(near).unionByName(low)
    nameless = spark.createDataFrame([(None, 1.0)], "k string, v double")
    fr = [0.05, 0.5, 0.75, 0.999]
    got = exact_percentiles(df.unionByName(nameless), ["k"], "v", fr, ["a", "b", "c", "d"])
    ref = df.groupBy("k").agg(F.count("v").alias("n"), F.percentile("v", fr).alias("q")).select(
        "k", "n", *[F.col("q")[i] for i in range(4)])
    assert diff_rows(got.collect(), ref.collect(), rel=0.0) == []


def test_approx_percentiles_rank_error_within_one_percent(spark):
    df = _skewed(spark, seed=3)
    fr = [0.5, 0.75, 0.95]
    got = {r["k"]: r for r in approx_percentiles(df, ["k"], "v", fr, ["a", "b", "c"]).collect()}
    values = {}
    for r in df.where("v is not null").collect():
        values.setdefault(r["k"], []).append(r["v"])
    for k, vs in values.items():
        n = len(vs)
        for p, name in zip(fr, ["a", "b", "c"]):
            v = got[k][name]
            below = sum(1 for x in vs if x < v)
            at_or_below = sum(1 for x in vs if x <= v)
            e = 0.01 * n + 1
            assert below - e <= p * n <= at_or_below + e, (k, p, v)
        assert min(vs) <= got[k]["a"] <= got[k]["b"] <= got[k]["c"] <= max(vs)
