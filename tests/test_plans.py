"""Plan shape: filters reach the scan, no Python UDFs, narrow scans."""

from __future__ import annotations

import pytest

from latscope.params import DEFAULT
from latscope.operators.rollup import minute_points
from latscope.plans import band_reports, scorecards
from latscope.sources.tables import Tables
from latscope.streaming.responses import quarantined_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(band_reports.average_bands(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts,2024-09-09T17:00), LessThan(ts,2024-09-10T17:00)" in plan \
        or "GreaterThanOrEqual(ts,2024-09-09T17:00)" in plan


def test_no_python_udfs(spark, sf001):
    for df in (band_reports.average_bands(spark, sf001),
               band_reports.percentile_bands(spark, sf001),
               scorecards.scorecard_rows(spark, sf001, DEFAULT, approx=False)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(band_reports.average_bands(spark, sf001))
    assert "ReadSchema: struct<request_id:bigint,ts:timestamp_ntz,endpoint_id:string,latency_us:double>" in plan


def test_minute_points_shuffle_the_requests_once(spark, sf0001):
    plan = _plan(minute_points(Tables(spark, sf0001).api_requests))
    assert plan.count("Exchange") == 1 and plan.count("Scan parquet") == 1


def test_streamed_responses_are_dealt_out_before_they_are_parsed(spark, sf0001):
    plan = _plan(quarantined_lines(Tables(spark, sf0001).metric_responses))
    assert "Generate" in plan.split("Exchange")[0] and "Generate" not in plan.split("Exchange")[1]
