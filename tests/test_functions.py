"""Scalar helpers: rounding, bands, statuses, percent text, time zones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from latscope.functions import (
    date_range_label,
    format_percent,
    latency_band,
    latency_to_ms,
    local_day,
    local_to_utc_text,
    ntz_literal,
    scorecard_status,
    usable,
)


def one(spark, col):
    return spark.range(1).select(col.alias("v")).collect()[0]["v"]


@pytest.mark.parametrize("us,ms", [(125, 0.12), (545, 0.55), (1015, 1.01), (999995, 1000.0),
                                   (2000005, 2000.0), (999996, 1000.0), (2000010, 2000.01)])
def test_latency_to_ms_rounds_half_even(spark, us, ms):
    assert one(spark, latency_to_ms(F.lit(float(us)))) == ms


def test_latency_to_ms_nan_is_null(spark):
    assert one(spark, latency_to_ms(F.lit(float("nan")))) is None


@pytest.mark.parametrize("ms,band,status", [
    (-1.0, "green", None), (999.0, "green", "green"), (999.5, "green", None),
    (1000.0, None, "yellow"), (1999.0, "yellow", "yellow"), (1999.5, "yellow", "red"),
    (2000.0, None, "red"), (2000.01, "red", "red"), (None, None, None), (float("nan"), None, None)])
def test_band_and_status_edges(spark, ms, band, status):
    v = F.lit(ms).cast("double")
    assert one(spark, latency_band(v)) == band
    assert one(spark, scorecard_status(v)) == status


@pytest.mark.parametrize("rate,text", [(0.0, "0 %"), (2.5, "2.50 %"), (2.999, "3 %"),
                                       (33.333, "33.33 %"), (5.0, "5 %"), (None, None)])
def test_format_percent(spark, rate, text):
    assert one(spark, format_percent(F.lit(rate).cast("double"))) == text


@pytest.mark.parametrize("value,ok", [(0.0, True), (12.5, True), (-1.0, False), (None, False),
                                      (float("nan"), False), (float("inf"), False)])
def test_usable_latency(spark, value, ok):
    assert (one(spark, usable(F.lit(value).cast("double"))) is not None) == ok


def test_local_to_utc_text(spark):
    assert one(spark, local_to_utc_text("2024-09-08T00:00:00", "Asia/Jakarta")) == "2024-09-07T17:00:00Z"


@pytest.mark.parametrize("utc,day", [("2024-09-07 16:59:59", dt.date(2024, 9, 7)),
                                     ("2024-09-07 17:00:00", dt.date(2024, 9, 8))])
def test_local_day_boundary(spark, utc, day):
    col = ntz_literal(dt.datetime.fromisoformat(utc))
    assert one(spark, local_day(col, "Asia/Jakarta")) == day


def test_local_day_ignores_session_time_zone(spark):
    col = ntz_literal(dt.datetime(2024, 9, 7, 17, 0))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert one(spark, local_day(col, "Asia/Jakarta")) == dt.date(2024, 9, 8)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_date_range_label(spark):
    label = date_range_label(F.lit(dt.date(2024, 8, 26)), F.lit(dt.date(2024, 9, 11)))
    assert one(spark, label) == "Date Range: 2024-08-26 - 2024-09-11"


def test_band_report_bounds_ignore_session_time_zone(spark, sf0001):
    from latscope.plans.band_reports import average_band_report
    before = spark.conf.get("spark.sql.session.timeZone")
    utc_rows = average_band_report(spark, sf0001).collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert average_band_report(spark, sf0001).collect() == utc_rows
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
