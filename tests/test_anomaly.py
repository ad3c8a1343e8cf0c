"""Anomalous minutes against a pandas brute force of the same rule."""

from __future__ import annotations

import numpy as np

from latscope.plans.anomaly import latency_anomaly_minutes


def test_anomalies_match_brute_force(spark, sf0001):
    got = {(r["endpoint_id"], r["bucket_ts"]) for r in latency_anomaly_minutes(spark, sf0001).collect()}
    reqs = spark.read.parquet(f"{sf0001}/api_requests.parquet").toPandas().drop_duplicates("request_id")
    ok = reqs[(reqs.latency_us >= 0) & np.isfinite(reqs.latency_us)].copy()
    ok["bucket_ts"] = ok.ts.dt.floor("min")
    means = ok.groupby(["endpoint_id", "bucket_ts"]).latency_us.mean().reset_index()
    means["hour"] = (means.bucket_ts + np.timedelta64(7, "h")).dt.hour
    means["log"] = np.log1p(means.latency_us)
    expected = set()
    for (ep, hour), g in means.groupby(["endpoint_id", "hour"]):
        q1, q3 = np.quantile(g.log, 0.25), np.quantile(g.log, 0.75)
        iqr = q3 - q1
        for _, r in g.iterrows():
            if r.log < q1 - 3 * iqr or r.log > q3 + 3 * iqr:
                expected.add((ep, r.bucket_ts.to_pydatetime()))
    assert got == expected
