"""Exported metric CSV in, band counts out: band edges, NaN, empty names and values."""

from __future__ import annotations

import datetime as dt
import glob
import os

from latscope.functions import latency_band, latency_to_ms
from latscope.operators.bands import band_counts
from latscope.sources.metric_csv import scan_metric_csv

# made-up export of one-minute averages, with edge values, an empty value, NaN and an empty name
CSV = "\n".join([
    'metricId,dt.entity.service_method,dt.entity.service_method.name,time,value',
    'avg,EP-1,/a,2024-09-07 17:00:00,999990',
    'avg,EP-1,/a,2024-09-07 17:01:00,999996',
    'avg,EP-1,/a,2024-09-07 17:02:00,1000000',
    'avg,EP-1,/a,2024-09-07 17:03:00,1000010',
    'avg,EP-1,/a,2024-09-07 17:04:00,1999500',
    'avg,EP-1,/a,2024-09-07 17:05:00,2000000',
    'avg,EP-1,/a,2024-09-07 17:06:00,2000010',
    'avg,EP-1,/a,2024-09-07 17:07:00,',
    'avg,EP-1,/a,2024-09-07 17:08:00,NaN',
    'avg,EP-2,/a,2024-09-07 17:00:00,500000',
    'avg,EP-3,/b,2024-09-07 17:00:00,1015',
    'avg,EP-4,/c,2024-09-07 17:00:00,1000000',
    'avg,EP-5,,2024-09-07 17:00:00,3000000',
    'avg,EP-6,"/d, ""quoted""",2024-09-07 17:00:00,5',
]) + "\n"


def test_band_counts_from_exported_csv(spark, workdir):
    path = f"{workdir}/export.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(CSV)
    points = scan_metric_csv(spark, path)
    assert points.count() == 14
    banded = points.withColumn("band", latency_band(latency_to_ms("value")))
    got = sorted(tuple(r) for r in band_counts(banded, ["api_name"]).collect())
    assert got == sorted([("/a", 2, 2, 1), ("/b", 1, 0, 0), ('/d, "quoted"', 1, 0, 0)])


def test_header_only_export_gives_no_points(spark, workdir):
    path = f"{workdir}/empty.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(CSV.splitlines()[0] + "\n")
    assert scan_metric_csv(spark, path).count() == 0


# made-up daily export in two files, with a repeated line and a nameless one
DAILY = ["latency:percentile(50),E1,/a,2024-09-07 17:00:00,1234567", "latency:percentile(50),E2,/a,2024-09-07 17:00:00,2000",
         "latency:percentile(50),E2,/a,2024-09-07 17:00:00,2000", "latency:percentile(90),E1,/a,2024-09-07 17:00:00,NaN",
         "request_count:sum,E1,/a,2024-09-07 17:00:00,", "server_error_rate:sum,E1,/a,2024-09-07 17:00:00,2.999",
         "latency:percentile(50),E3,,2024-09-07 17:00:00,9000", "request_count:sum,E4,/c,2024-09-07 17:00:00,7",
         'latency:percentile(70),E4,"/b, ""x""",2024-09-01 16:59:59,3000000', "latency:percentile(70),E4,/b,2024-09-08 17:00:00,5000"]
