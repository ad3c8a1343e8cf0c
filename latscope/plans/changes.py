"""What changed: slow spells, weeks compared, and reports restated by late requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latscope.functions import latency_band, latency_to_ms, local_day, local_to_utc, minute_bucket, usable
from latscope.functions.measures import BANDS
from latscope.operators.bands import side_by_side_band_counts
from latscope.operators.comparison import chance_of_higher
from latscope.operators.incidents import red_runs
from latscope.operators.quantiles import exact_percentiles
from latscope.operators.rollup import requests_by_minute
from latscope.params import DEFAULT, ReportParams
from latscope.plans.common import names_of, order, zone_requests
from latscope.sources.tables import Tables


def slow_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive red one-minute means of an endpoint, joined to incidents to review one by one.

    Minutes without a request don't end an incident.  Columns: endpoint_id,
    started, last_red, ended (the endpoint's next point), api_name, red_minutes,
    requests, peak_ms.
    """
    t = Tables(spark, data_dir)
    ms = latency_to_ms("avg_us")
    points = (requests_by_minute(t.api_requests).groupBy("endpoint_id", "bucket_ts")
              .agg(F.avg("_lat").alias("avg_us"), F.count("_lat").alias("requests")).where("requests > 0")
              .select("endpoint_id", "bucket_ts", "requests", ms.alias("ms"),
                      F.coalesce(latency_band(ms) == "red", F.lit(False)).alias("red")))
    named = red_runs(points).join(t.service_methods.select("endpoint_id", "api_name"), "endpoint_id", "left")
    return named.select("endpoint_id", "started", "last_red", "ended", "api_name", "red_minutes", "requests", "peak_ms")


def week_over_week_latency(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT,
                           second_week: dt.date = dt.date(2024, 9, 17)) -> DataFrame:
    """Latencies of each API in two successive weeks of local days.

    ``slower`` is the chance that a request of the second week took longer than one of
    the first: 0.5 without a change.  Columns: api_name, n_before, n_after,
    p50_before_us, p50_after_us, p90_before_us, p90_after_us, slower.
    """
    t = Tables(spark, data_dir)
    start = dt.datetime.combine(second_week, dt.time())
    week = dt.timedelta(days=7)
    reqs, endpoints = zone_requests(t, params, (start - week, start + week), ["ts"])
    named = (names_of(reqs, endpoints).where(F.col("api_name").isNotNull())
             .select("api_name", usable("latency_us").alias("latency"),
                     (local_day("ts", params.tz) >= F.lit(second_week)).alias("after")).where("latency is not null"))
    pcts = exact_percentiles(named, ["api_name", "after"], "latency", [0.5, 0.9], ["p50", "p90"])
    weeks = pcts.groupBy("api_name").agg(*[
        F.max(F.when(F.col("after") == after, F.col(p))).alias(f"{p}_{name}_us")
        for p in ("p50", "p90") for name, after in (("before", False), ("after", True))])
    report = chance_of_higher(named, ["api_name"], "latency", "after").join(weeks, "api_name")
    return order(report.select("api_name", F.col("n_first").alias("n_before"), F.col("n_second").alias("n_after"),
                               "p50_before_us", "p50_after_us", "p90_before_us", "p90_after_us",
                               F.col("higher").alias("slower")), "api_name")


def restated_band_counts(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    """Each day's average band counts as known when the day closed, beside the final ones.

    Both versions of a one-minute mean come from one aggregation: over the requests
    received before the local day was over, and over all.  ``changed`` counts the points
    whose band differs.  Columns: day, api_name, green_first, yellow_first, red_first,
    green_final, yellow_final, red_final, changed.
    """
    t = Tables(spark, data_dir)
    reqs, endpoints = zone_requests(t, params, params.scorecard_range, ["ts", "received_ts"])
    latency, day = usable("latency_us"), local_day("ts", params.tz)
    closed = local_to_utc(F.date_add(day, 1).cast("timestamp_ntz"), params.tz)
    points = (reqs.groupBy("endpoint_id", minute_bucket("ts").alias("bucket_ts"))
              .agg(F.avg(F.when(F.col("received_ts") < closed, latency)).alias("first"), F.avg(latency).alias("final"))
              .select("endpoint_id", local_day("bucket_ts", params.tz).alias("day"),
                      *[latency_band(latency_to_ms(v)).alias(v) for v in ("first", "final")]))
    changed = F.count_if(~F.col("first").eqNullSafe(F.col("final"))).alias("changed")
    counts = side_by_side_band_counts(names_of(points, endpoints), ["day", "api_name"],
                                      {"first": "first", "final": "final"}, [changed])
    return order(counts.select("day", "api_name", *[f"{b}_{v}" for v in ("first", "final") for b in BANDS], "changed"),
                 "day", "api_name")
