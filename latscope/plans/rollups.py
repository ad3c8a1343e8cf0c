"""Metric points and cleaned requests from the request log.

``minute_rollup`` and ``daily_rollup`` turn all distinct requests into
one-minute and local-day points per endpoint; ``approx_*`` are the same with
sketch-based percentiles; ``dedupe_requests`` and ``enrich_requests`` give
one row per request.  Each accepts an ``output`` path: when set, the result
is written there as Parquet and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latscope.functions import local_day, usable, utc_to_local
from latscope.operators import requests as rq
from latscope.operators.rollup import (
    DAY_FRACTIONS,
    MINUTE_FRACTIONS,
    daily_points,
    latency_percentiles,
    minute_points,
    pct_names,
    with_bucket,
)
from latscope.params import DEFAULT, ReportParams
from latscope.plans.common import series_of
from latscope.operators.requests import zone_endpoints
from latscope.sources.sinks import written_table
from latscope.sources.tables import Tables

REQUEST_COLUMNS = ["request_id", "ts", "endpoint_id", "latency_us", "is_server_error"]


def minute_rollup(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One-minute points per endpoint over all distinct requests.

    Columns: endpoint_id, bucket_ts, api_name, requests, errors, error_rate,
    latency_count, avg_us, p50_us, p75_us, p95_us.
    """
    t = Tables(spark, data_dir)
    points = minute_points(t.api_requests.select(*REQUEST_COLUMNS), t.service_methods)
    return written_table(points, output, "minute-points")


def daily_rollup(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT,
                 output: str | None = None) -> DataFrame:
    """Local-day points per endpoint over all distinct requests.

    Columns: endpoint_id, day, api_name, requests, errors, error_rate,
    latency_count, p50_us, p70_us, p90_us.
    """
    t = Tables(spark, data_dir)
    reqs = rq.dedupe_requests(t.api_requests.select(*REQUEST_COLUMNS))
    return written_table(daily_points(reqs, t.service_methods, params.tz), output, "daily-points")


def approx_minute_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate one-minute p50, p75, p95 per endpoint (rank error about n/accuracy).

    Columns: endpoint_id, bucket_ts, n, p50_us, p75_us, p95_us.
    """
    t = Tables(spark, data_dir)
    reqs = with_bucket(rq.dedupe_requests(t.api_requests.select("request_id", "endpoint_id", "ts",
                                                                 "latency_us")), "bucket_ts")
    return latency_percentiles(reqs, ["endpoint_id", "bucket_ts"], MINUTE_FRACTIONS,
                               pct_names(MINUTE_FRACTIONS), approx=True, accuracy=accuracy)


def approx_daily_percentiles(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT,
                             accuracy: int = 1000) -> DataFrame:
    """Approximate local-day p50, p70, p90 per endpoint (rank error about n/accuracy).

    Columns: endpoint_id, day, n, p50_us, p70_us, p90_us.
    """
    t = Tables(spark, data_dir)
    reqs = with_bucket(rq.dedupe_requests(t.api_requests.select("request_id", "endpoint_id", "ts",
                                                                 "latency_us")), "day", params.tz)
    return latency_percentiles(reqs, ["endpoint_id", "day"], DAY_FRACTIONS,
                               pct_names(DAY_FRACTIONS), approx=True, accuracy=accuracy)


def dedupe_requests(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per distinct request_id with all seven columns as stored."""
    t = Tables(spark, data_dir)
    return written_table(rq.dedupe_requests(t.api_requests), output, "requests")


def enrich_requests(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT,
                    output: str | None = None) -> DataFrame:
    """Distinct requests with display name, zone name, local time and local day.

    Requests of unknown endpoints are kept with NULL name and zone.  The
    endpoint dimension is joined with a left join; Spark broadcasts it when
    its measured size allows, and adaptive execution splits the partitions of
    a busy endpoint otherwise.
    """
    t = Tables(spark, data_dir)
    dims = (t.service_methods.select("endpoint_id", "api_name", "zone_id")
            .join(F.broadcast(t.zones), "zone_id", "left")
            .select("endpoint_id", "api_name", "zone_name"))
    reqs = rq.dedupe_requests(t.api_requests.select(*REQUEST_COLUMNS))
    out = reqs.join(dims, "endpoint_id", "left").select(
        *REQUEST_COLUMNS, "api_name", "zone_name",
        utc_to_local("ts", params.tz).alias("local_ts"), local_day("ts", params.tz).alias("day"))
    return written_table(out, output, "enriched-requests")


def limit_series(spark: SparkSession, data_dir: str,
                 params: ReportParams = DEFAULT.with_(series_limit=700)) -> DataFrame:
    """The first N series (default 700) of the zone with usable latency on the band day.

    Columns: endpoint_id, api_name, series_rank (1-based, by name then id).
    """
    limit = params.required_limit()
    t = Tables(spark, data_dir)
    endpoints = zone_endpoints(t.service_methods, t.zones, params.zone_name)
    reqs = rq.in_local_range(t.api_requests.select("endpoint_id", "ts", "latency_us"),
                             params.band_range, params.tz)
    reqs = reqs.where(usable("latency_us").isNotNull()).join(
        endpoints.select("endpoint_id"), "endpoint_id", "left_semi")
    return series_of(reqs, endpoints, limit).orderBy("series_rank")
