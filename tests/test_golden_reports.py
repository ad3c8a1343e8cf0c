"""Reports on small hand-made request tables: band edges, pooling, gaps, day boundary."""

from __future__ import annotations

import datetime as dt

from builders import OTHER_ZONE_ID, method, request, write_folder
from latscope.plans import band_reports, scorecards
from latscope.params import ReportParams

DAY = "2024-09-09 17:"   # local day 2024-09-10 in Asia/Jakarta starts at 17:00 UTC


def test_average_band_report_edges_and_pooling(spark, workdir):
    # made-up requests: one per minute unless noted
    reqs = [
        request(1, DAY + "00:00", "EP-1", 999990.0),     # 999.99 ms: green
        request(2, DAY + "01:00", "EP-1", 999996.0),     # rounds to 1000.00: no band
        request(3, DAY + "02:00", "EP-1", 1000010.0),    # 1000.01: yellow
        request(4, DAY + "03:00", "EP-1", 1999500.0),    # 1999.5: yellow
        request(5, DAY + "04:00", "EP-1", 2000000.0),    # exactly 2000: no band
        request(6, DAY + "05:00", "EP-1", 2000010.0),    # red
        request(7, DAY + "06:00", "EP-1", None),         # no usable latency: no point
        request(8, DAY + "07:00", "EP-1", float("nan")),
        request(9, DAY + "08:00", "EP-1", -1.0),
        request(10, DAY + "00:10", "EP-2", 500000.0),    # same name as EP-1: pooled
        request(10, DAY + "00:10", "EP-2", 500000.0),    # redelivered copy
        request(11, DAY + "00:00", "EP-3", 1015.0),      # 1.01 ms
        request(12, DAY + "00:00", "EP-4", 1000000.0),   # only an unbanded point: no row
        request(13, DAY + "00:00", "EP-5", 3000000.0),   # unnamed endpoint
        request(14, DAY + "00:00", "EP-6", 10.0),        # other zone
        request(15, "2024-09-09 16:59:59", "EP-3", 10.0),  # previous local day
        request(16, DAY + "20:00", "EP-3", 3000000.0),   # two requests in one minute: mean
        request(17, DAY + "20:30", "EP-3", 1000.0),
    ]
    methods = [method("EP-1", "/a"), method("EP-2", "/a"), method("EP-3", "/b"), method("EP-4", "/c"),
               method("EP-5", None), method("EP-6", "/z", OTHER_ZONE_ID)]
    folder = write_folder(spark, workdir, reqs, methods)
    got = [tuple(r) for r in band_reports.average_band_report(spark, folder).collect()]
    assert got == [("/a", 2, 2, 1), ("/b", 1, 1, 0)]


def test_percentile_band_report_keeps_gaps_null(spark, workdir):
    reqs = [
        # /a: three requests in the minute 17:00
        request(1, DAY + "00:00", "EP-1", 100000.0), request(2, DAY + "00:01", "EP-1", 200000.0),
        request(3, DAY + "00:02", "EP-1", 9000000.0),
        # /b: p50 exactly 1000 ms (no band) but p75 and p95 yellow
        request(4, DAY + "01:00", "EP-2", 1000000.0), request(5, DAY + "01:01", "EP-2", 1000000.0),
        request(6, DAY + "01:02", "EP-2", 1500000.0), request(7, DAY + "01:03", "EP-2", 1500000.0),
    ]
    methods = [method("EP-1", "/a"), method("EP-2", "/b")]
    folder = write_folder(spark, workdir, reqs, methods)
    got = {r["api_name"]: tuple(r)[1:] for r in band_reports.percentile_band_report(spark, folder).collect()}
    # one minute: 100, 200, 9000 ms -> p50 = 200 (green), p75 = 4600 and p95 = 8120 (red)
    assert got["/a"] == (1, 0, 0, 0, 0, 1, 0, 0, 1)
    # minute 01:00: latencies 1000, 1000, 1500, 1500 ms -> p50 = 1250, p75 = 1500, p95 = 1500
    assert got["/b"] == (0, 1, 0, 0, 1, 0, 0, 1, 0)


def test_percentile_band_report_null_columns_for_unbanded_percentile(spark, workdir):
    reqs = [request(1, DAY + "00:00", "EP-1", 1000000.0), request(2, DAY + "00:00", "EP-1", 1000000.0),
            request(3, DAY + "00:00", "EP-1", 1000000.0), request(4, DAY + "00:00", "EP-1", 1000000.0),
            request(5, DAY + "00:00", "EP-1", 9000000.0)]
    folder = write_folder(spark, workdir, reqs, [method("EP-1", "/a")])
    row = band_reports.percentile_band_report(spark, folder).collect()[0]
    # p50 = p75 = 1000 ms exactly (unbanded), p95 = 7400 ms (red)
    assert tuple(row) == ("/a", None, None, None, None, None, None, 0, 0, 1)


def test_daily_scorecard_unweighted_means_and_day_boundary(spark, workdir):
    params = ReportParams(scorecard_from=dt.date(2024, 8, 26), scorecard_days=2)
    reqs = [
        request(1, "2024-08-25 17:00:00", "EP-1", 100250.0, error=True),
        request(2, "2024-08-25 18:00:00", "EP-1", 100250.0, error=False),
        request(3, "2024-08-25 19:00:00", "EP-2", 200000.0, error=False),
        request(4, "2024-08-26 16:59:59", "EP-3", 1000000.0, error=None),
        request(5, "2024-08-26 17:00:00", "EP-3", 2000000.0, error=False),
        request(6, "2024-08-26 17:30:00", "EP-3", None, error=True),
    ]
    methods = [method("EP-1", "/a"), method("EP-2", "/a"), method("EP-3", "/b")]
    folder = write_folder(spark, workdir, reqs, methods)
    got = [tuple(r) for r in scorecards.daily_scorecard(spark, folder, params).collect()]
    assert got == [
        (dt.date(2024, 8, 26), "/a", 150.125, 150.125, 150.125, "25 %", 3),
        (dt.date(2024, 8, 26), "/b", 1000.0, 1000.0, 1000.0, "0 %", 1),
        (dt.date(2024, 8, 27), "/b", 2000.0, 2000.0, 2000.0, "50 %", 2),
    ]


def test_empty_input_gives_empty_reports(spark, workdir):
    folder = write_folder(spark, workdir, [], [method("EP-1", "/a")])
    assert band_reports.average_band_report(spark, folder).count() == 0
    assert band_reports.percentile_band_report(spark, folder).count() == 0
    assert scorecards.daily_scorecard(spark, folder).count() == 0
