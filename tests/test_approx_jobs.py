"""Approximate jobs against exact ranks computed with pandas on the smallest tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from latscope.plans import rollups, scorecards


def _usable_requests(spark, data_dir):
    reqs = spark.read.parquet(f"{data_dir}/api_requests.parquet").toPandas().drop_duplicates("request_id")
    reqs["day"] = (reqs.ts + pd.Timedelta(hours=7)).dt.date
    return reqs, reqs[(reqs.latency_us >= 0) & np.isfinite(reqs.latency_us)]


def test_approx_daily_percentiles_rank_error(spark, sf0001):
    _, ok = _usable_requests(spark, sf0001)
    groups = {k: np.sort(g.latency_us.values) for k, g in ok.groupby(["endpoint_id", "day"])}
    got = rollups.approx_daily_percentiles(spark, sf0001).collect()
    assert len(got) == len(groups)
    for r in got:
        vs = groups[(r["endpoint_id"], r["day"])]
        n = len(vs)
        assert r["n"] == n
        for p, name in ((0.5, "p50_us"), (0.7, "p70_us"), (0.9, "p90_us")):
            v = r[name]
            lo, hi = np.searchsorted(vs, v, "left"), np.searchsorted(vs, v, "right")
            e = 0.01 * n + 1
            assert lo - e <= p * n <= hi + e
        assert vs[0] <= r["p50_us"] <= r["p70_us"] <= r["p90_us"] <= vs[-1]


def test_approx_daily_scorecard_within_rank_bounds(spark, sf0001):
    exact = {(r["day"], r["api_name"]): r for r in scorecards.daily_scorecard(spark, sf0001).collect()}
    approx = {(r["day"], r["api_name"]): r for r in scorecards.approx_daily_scorecard(spark, sf0001).collect()}
    assert exact.keys() == approx.keys()
    reqs, ok = _usable_requests(spark, sf0001)
    methods = spark.read.parquet(f"{sf0001}/service_methods.parquet").toPandas()
    zones = spark.read.parquet(f"{sf0001}/zones.parquet").toPandas()
    zone_id = zones[zones.zone_name == "retail-api"].zone_id.iloc[0]
    eps = methods[methods.zone_id == zone_id][["endpoint_id", "api_name"]]
    lo_ts, hi_ts = pd.Timestamp("2024-09-09 17:00:00"), pd.Timestamp("2024-09-25 17:00:00")
    ok = ok[(ok.ts >= lo_ts) & (ok.ts < hi_ts)].merge(eps, on="endpoint_id")

    def ms(v):
        return np.rint(v / 1000 * 100) / 100

    for key, row in approx.items():
        e_row = exact[key]
        for c in ("error_rate", "total_requests"):
            assert row[c] == e_row[c]
        day, name = key
        sub = ok[(ok.day == day) & (ok.api_name == name)]
        for p, col in ((0.5, "p50"), (0.7, "p70"), (0.9, "p90")):
            los, his = [], []
            for _, g in sub.groupby("endpoint_id"):
                vs = np.sort(g.latency_us.values)
                n = len(vs)
                e = 0.01 * n + 1
                los.append(ms(vs[max(1, math.floor(p * n - e)) - 1]))
                his.append(ms(vs[min(n, math.ceil(p * n + e)) - 1]))
            if row[col] is None:
                assert e_row[col] is None
                continue
            assert np.mean(los) - 1e-9 <= row[col] <= np.mean(his) + 1e-9
