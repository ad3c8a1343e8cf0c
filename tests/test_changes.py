"""Incidents, weeks compared and quantile sketches against plain Python, on made-up points."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from latscope.operators.comparison import chance_of_higher
from latscope.operators.incidents import red_runs
from latscope.operators.load import with_in_flight
from latscope.operators.quantiles import latency_sketches, sketched_percentiles

START = dt.datetime(2024, 9, 1)


def plain_incidents(points):
    """(started, last_red, ended, red_minutes, requests, peak) of one endpoint by a loop over its points."""
    out, run = [], []
    for ts, red, requests, ms in [*sorted(points), (None, False, 0, 0.0)]:
        if red:
            run.append((ts, requests, ms))
        elif run:
            out.append((run[0][0], run[-1][0], ts, len(run), sum(r[1] for r in run), max(r[2] for r in run)))
            run = []
    return out


def test_incidents_across_slice_borders(spark):
    draw = random.Random(11)
    points = {}
    for e in range(60):
        share = draw.choice([0.0, 0.3, 0.7, 0.95, 1.0])
        minutes = sorted(draw.sample(range(0, 5 * 1440, 60), draw.randrange(1, 90)))
        points[f"e{e}"] = [(START + dt.timedelta(minutes=m), draw.random() < share, draw.randrange(1, 9), draw.random() * 9000)
                           for m in minutes]
    df = spark.createDataFrame([(e, *p) for e, rows in points.items() for p in rows],
                               "endpoint_id string, bucket_ts timestamp_ntz, red boolean, requests long, ms double")
    expected = sorted((e, *i) for e, rows in points.items() for i in plain_incidents(rows))
    assert any(i[1].date() < i[2].date() for i in expected)
    for time_slice in (None, F.date_trunc("hour", F.col("bucket_ts").cast("timestamp")), F.lit(1)):
        assert sorted(tuple(r) for r in red_runs(df, time_slice).collect()) == expected


def test_only_points_near_red_ones_are_aggregated(spark):
    points = spark.range(1000).select(
        F.lit("e").alias("endpoint_id"), F.timestamp_seconds(F.col("id") * 60).cast("timestamp_ntz").alias("bucket_ts"),
        (F.col("id") == 500).alias("red"), F.lit(1).alias("requests"), F.lit(1.0).alias("ms"))
    plan = red_runs(points)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Filter \(+red#", plan)
    assert [r["red_minutes"] for r in red_runs(points).collect()] == [1]


def test_chance_of_higher_equals_all_pairs_and_mirrors(spark):
    draw = random.Random(12)
    rows = [(k, float(draw.choice([0, 1, 2, 100, draw.randrange(100, 130), draw.random() * 1e6])), draw.random() < 0.4)
            for k in "abc" for _ in range(150)] + [("only", 1.0, True)]
    df = spark.createDataFrame(rows, "k string, v double, second boolean")
    got = {r["k"]: r for r in chance_of_higher(df, ["k"], "v", "second").collect()}
    swapped = {r["k"]: r["higher"] for r in chance_of_higher(
        df.withColumn("second", ~F.col("second")), ["k"], "v", "second").collect()}
    for k in "abc":
        first, second = ([v for key, v, s in rows if key == k and s == flag] for flag in (False, True))
        pairs = sum((b > a) + (b == a) / 2 for a in first for b in second) / (len(first) * len(second))
        assert (got[k]["n_first"], got[k]["n_second"]) == (len(first), len(second))
        assert abs(got[k]["higher"] - pairs) < 1e-12 and abs(swapped[k] - 1 + pairs) < 1e-12
    assert got["only"]["higher"] is None and got["only"]["n_second"] == 1


def test_sketches_merge_within_their_rank_error(spark):
    hot = spark.range(300_000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise("warm").alias("name"),
                                      (F.col("id") % 4).alias("day"), ((F.col("id") * 7919) % 300_007).cast("double").alias("v"))
    sketches = latency_sketches(hot, ["day", "name"], "v")
    for keys in (["day", "name"], ["name"]):
        got = sketched_percentiles(sketches, keys, [0.5, 0.9], ["p50", "p90"])
        ranks = hot.join(got, keys).groupBy(*keys).agg(F.count("v").alias("rows"), F.first("n").alias("n"), *[
            (F.count_if(F.col("v") <= F.col(p)) / F.count("v")).alias(p) for p in ("p50", "p90")])
        for r in ranks.collect():
            assert r["rows"] == r["n"] and abs(r["p50"] - 0.5) < 0.01 and abs(r["p90"] - 0.9) < 0.01


def test_requests_in_flight_equal_all_pairs(spark):
    draw = random.Random(13)
    rows = [(i, draw.choice("aab"), START + dt.timedelta(microseconds=draw.randrange(0, 400_000_000, 500_000)),
             draw.choice([0.0, 499_999.5, 500_000.0, 500_000.5, draw.random() * 2e8, 1e300])) for i in range(300)]
    df = spark.createDataFrame([*rows, (300, None, START, 1.0), (301, "a", START, None)],
                               "id long, key string, ts timestamp_ntz, latency_us double")
    expected = {i: sum(k == key and s <= ts and (ts - s) / dt.timedelta(microseconds=1) <= us for _, k, s, us in rows)
                for i, key, ts, _ in rows}
    assert {r["id"]: r["in_flight"] for r in with_in_flight(df, "key").collect()} == expected
