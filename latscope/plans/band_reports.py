"""One-minute latency band reports from the request log.

``average_band_report``     per API name, green/yellow/red counts of minute means
``percentile_band_report``  the same for minute p50, p75 and p95, side by side
and their variants: every zone at once, the series-limited form, per local
day across a range, the slowest names, and an approximate-percentile form.

A point is one (endpoint, UTC minute) with a usable latency; its value is
rounded to ms and banded.  Points take their endpoint's display name, NULL
names are dropped, and endpoints sharing a name are pooled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latscope.functions import local_day
from latscope.operators.bands import band_counts, banded, side_by_side_band_counts
from latscope.operators.requests import (
    dedupe_requests,
    in_local_range,
    zoned_endpoints,
)
from latscope.operators.rollup import MINUTE_FRACTIONS, latency_percentiles, minute_means, pct_names, with_bucket
from latscope.params import DEFAULT, ReportParams
from latscope.plans.common import names_of, order, zone_requests
from latscope.sources.sinks import written_report
from latscope.sources.tables import Tables

BAND_COLUMNS = ["green", "yellow", "red"]
PERCENTILE_SUFFIXES = ("50", "75", "95")


def _average_counts(points: DataFrame, group_cols: list[str]) -> DataFrame:
    return band_counts(banded(points, "avg_us"), group_cols).select(*group_cols, *BAND_COLUMNS)


def average_band_report(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT,
                        output: str | None = None) -> DataFrame:
    """Per api_name: green, yellow, red counts of one-minute mean latencies.

    One zone, one local day.  Columns: api_name, green, yellow, red.
    """
    return written_report(average_bands(spark, data_dir, params), output, "average-bands", "api_name")


def average_bands(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    """The rows of the average band report as a lazy plan; nothing is saved."""
    t = Tables(spark, data_dir)
    reqs, endpoints = zone_requests(t, params, params.band_range, ["ts"])
    points = names_of(minute_means(reqs), endpoints)
    return order(_average_counts(points, ["api_name"]), "api_name")


def average_band_report_limited(spark: SparkSession, data_dir: str,
                                params: ReportParams = DEFAULT.with_(series_limit=700)) -> DataFrame:
    """The average band report over the first N series of the zone (default 700)."""
    params.required_limit()
    return average_band_report(spark, data_dir, params)


def _percentile_points(reqs: DataFrame, approx: bool = False) -> DataFrame:
    keyed = with_bucket(reqs, "bucket_ts")
    names = pct_names(MINUTE_FRACTIONS)
    pts = latency_percentiles(keyed, ["endpoint_id", "bucket_ts"], MINUTE_FRACTIONS, names, approx)
    for suffix, name in zip(PERCENTILE_SUFFIXES, names):
        pts = banded(pts, name, f"band_{suffix}")
    return pts


def _percentile_counts(points: DataFrame, group_cols: list[str]) -> DataFrame:
    cols = {s: f"band_{s}" for s in PERCENTILE_SUFFIXES}
    out = side_by_side_band_counts(points, group_cols, cols)
    return out.select(*group_cols, *[f"{b}_{s}" for s in PERCENTILE_SUFFIXES for b in BAND_COLUMNS])


def percentile_band_report(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT,
                           approx: bool = False,
                           output: str | None = None) -> DataFrame:
    """Per api_name: band counts of one-minute p50, p75, p95, side by side.

    A percentile with no banded point for a name leaves its three columns
    NULL; a name with no banded point at all gives no row.
    """
    return written_report(percentile_bands(spark, data_dir, params, approx), output, "percentile-bands", "api_name")


def percentile_bands(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT,
                     approx: bool = False) -> DataFrame:
    """The rows of the percentile band report as a lazy plan; nothing is saved."""
    t = Tables(spark, data_dir)
    reqs, endpoints = zone_requests(t, params, params.band_range, ["ts"])
    points = names_of(_percentile_points(reqs, approx), endpoints)
    return order(_percentile_counts(points, ["api_name"]), "api_name")


def approx_percentile_band_report(spark: SparkSession, data_dir: str,
                                  params: ReportParams = DEFAULT) -> DataFrame:
    """The percentile band report from approximate one-minute percentiles.

    Same columns as ``percentile_band_report``; each minute's percentiles come
    from a bounded-size sketch, so a very busy endpoint costs no more memory
    than a quiet one.  Points close to a band edge may land in the
    neighbouring band.
    """
    return percentile_bands(spark, data_dir, params, approx=True)


def _all_zone_requests(t: Tables, params: ReportParams, local_range) -> tuple[DataFrame, DataFrame]:
    endpoints = zoned_endpoints(t.service_methods, t.zones)
    reqs = (in_local_range(t.api_requests.select("request_id", "endpoint_id", "ts", "latency_us"),
                           local_range, params.tz)
            .join(endpoints.select("endpoint_id"), "endpoint_id", "left_semi"))
    return dedupe_requests(reqs), endpoints


def zone_average_band_report(spark: SparkSession, data_dir: str,
                             params: ReportParams = DEFAULT) -> DataFrame:
    """The average band report for every zone at once, keyed (zone_name, api_name)."""
    t = Tables(spark, data_dir)
    reqs, endpoints = _all_zone_requests(t, params, params.band_range)
    points = minute_means(reqs).join(endpoints, "endpoint_id")
    return order(_average_counts(points, ["zone_name", "api_name"]), "zone_name", "api_name")


def zone_percentile_band_report(spark: SparkSession, data_dir: str,
                                params: ReportParams = DEFAULT) -> DataFrame:
    """The percentile band report for every zone at once, keyed (zone_name, api_name)."""
    t = Tables(spark, data_dir)
    reqs, endpoints = _all_zone_requests(t, params, params.band_range)
    points = _percentile_points(reqs).join(endpoints, "endpoint_id")
    return order(_percentile_counts(points, ["zone_name", "api_name"]), "zone_name", "api_name")


def daily_band_counts(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    """Average band counts per (local day, api_name) across the scorecard range.

    The day of a point is the local date of its minute's start, so each day's
    rows equal the average band report of that day.
    """
    t = Tables(spark, data_dir)
    reqs, endpoints = zone_requests(t, params, params.scorecard_range, ["ts"])
    points = (names_of(minute_means(reqs), endpoints)
              .withColumn("day", local_day("bucket_ts", params.tz)))
    return order(_average_counts(points, ["day", "api_name"]), "day", "api_name")


def slowest_apis(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT,
                 top: int = 10) -> DataFrame:
    """The ``top`` names with the largest share of red minute means on the band day.

    Ties go to the larger red count, then to api_name in binary order.
    Columns: rank, api_name, banded, red, red_share.
    """
    counts = average_bands(spark, data_dir, params)
    scored = counts.select(
        "api_name", (F.col("green") + F.col("yellow") + F.col("red")).alias("banded"), "red"
    ).withColumn("red_share", F.col("red") / F.col("banded"))
    ranking = [F.col("red_share").desc(), F.col("red").desc(), F.col("api_name").asc()]
    best = scored.orderBy(*ranking).limit(top)
    rank = F.row_number().over(Window.orderBy(*ranking)).cast("int")
    return best.select(rank.alias("rank"), "api_name", "banded", "red", "red_share").orderBy("rank")

