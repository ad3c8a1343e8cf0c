"""Slices of fetches: bounds, lengths by resolution, URLs; and bodies read from files."""

from __future__ import annotations

from latscope.sources.metric_service import scan_metric_slices, slice_plan
from latscope.schemas import METRIC_CSV_HEADER

FETCHES = "metric_id string, resolution string, zone_id long, range_from string, range_to string"


def test_slices_cover_each_range_once(spark):
    fetches = spark.createDataFrame([("m:percentile(50)", "1m", -7, "2024-09-10T00:00:00", "2024-09-10T02:30:00"),
                                     ("m x", "1d", 8, "2024-09-01T00:00:00", "2024-10-11T00:00:00"),
                                     ("empty", "1m", 8, "2024-09-01T00:00:00", "2024-09-01T00:00:00")], FETCHES)
    got = slice_plan(fetches, "http://host/{zone}/{metric}?r={resolution}&from={from}&to={to}").orderBy("url").collect()
    assert [(r["slice_from"], r["slice_to"]) for r in got] == [
        ("2024-09-09T17:00:00Z", "2024-09-09T18:00:00Z"), ("2024-09-09T18:00:00Z", "2024-09-09T19:00:00Z"),
        ("2024-09-09T19:00:00Z", "2024-09-09T19:30:00Z"),
        ("2024-08-31T17:00:00Z", "2024-09-30T17:00:00Z"), ("2024-09-30T17:00:00Z", "2024-10-10T17:00:00Z")]
    assert got[0]["url"] == ("http://host/-7/m%3Apercentile%2850%29?r=1m&from=2024-09-09T17%3A00%3A00Z"
                             "&to=2024-09-09T18%3A00%3A00Z")


def test_points_of_many_fetches_in_one_plan(spark, workdir):
    for zone in (1, 2):
        with open(f"{workdir}/{zone}", "w", encoding="utf-8") as f:     # made-up bodies
            f.write(f"{METRIC_CSV_HEADER}\nm,E{zone},/a,2024-09-10 00:00:00,{zone}\nm,E{zone},cut sho")
    fetches = spark.createDataFrame([("m", "1d", z, "2024-09-01T00:00:00", "2024-09-17T00:00:00") for z in (1, 2)], FETCHES)
    points = scan_metric_slices(fetches, f"file://{workdir}/{{zone}}")
    assert sorted((r["zone_id"], r["endpoint_id"], r["value"]) for r in points.collect()) == [(1, "E1", 1.0), (2, "E2", 2.0)]
