"""The daily scorecard and its variants.

Per API name and local day: mean of the endpoints' p50, p70 and p90 in ms,
the mean of their server error rates as text, and total requests.  The
percentiles of an endpoint-day come from that day's requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latscope.functions import date_range_label, latency_to_ms, local_day, scorecard_status, usable
from latscope.operators.quantiles import exact_percentiles, latency_sketches, sketched_percentiles
from latscope.operators.rollup import DAY_FRACTIONS, daily_points, pct_names
from latscope.operators.scorecard import SCORECARD_COLUMNS, scorecard_from_points
from latscope.params import DEFAULT, ReportParams
from latscope.plans.common import names_of, order, zone_requests
from latscope.sources.sinks import written_report, written_table
from latscope.sources.tables import Tables


def scorecard_rows(spark: SparkSession, data_dir: str, params: ReportParams, approx: bool) -> DataFrame:
    t = Tables(spark, data_dir)
    reqs, endpoints = zone_requests(t, params, params.scorecard_range,
                                    ["ts", "is_server_error"], series_needs_latency=False)
    points = names_of(daily_points(reqs, None, params.tz, approx).drop("api_name"), endpoints)
    return order(scorecard_from_points(points).select(*SCORECARD_COLUMNS), "day", "api_name")


def daily_scorecard(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT,
                    output: str | None = None) -> DataFrame:
    """Columns: day, api_name, p50, p70, p90, error_rate, total_requests."""
    report = scorecard_rows(spark, data_dir, params, approx=False)
    return written_report(report, output, "scorecard", "day", "api_name")


def approx_daily_scorecard(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    """The daily scorecard with approximate endpoint-day percentiles.

    Counts and rates stay exact; each endpoint-day's percentiles come from a
    bounded-size sketch, for zones whose busiest endpoints make exact daily
    percentiles too costly.
    """
    return scorecard_rows(spark, data_dir, params, approx=True)


def daily_scorecard_limited(spark: SparkSession, data_dir: str,
                            params: ReportParams = DEFAULT.with_(series_limit=700)) -> DataFrame:
    """The daily scorecard over the first N series of the zone (default 700).

    A series here is an endpoint with any request in range.
    """
    params.required_limit()
    return scorecard_rows(spark, data_dir, params, approx=False)


def daily_scorecard_status(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    """The daily scorecard plus a status per percentile and the date-range label.

    Status edges are inclusive integers (0-999 green, 1000-1999 yellow, above
    1999 red), unlike the report bands.  The label names the local start date
    and the exclusive local end date.
    """
    start, end = params.scorecard_range
    card = scorecard_rows(spark, data_dir, params, approx=False)
    label = date_range_label(F.lit(start.date()), F.lit(end.date()))
    return order(card.select(
        *SCORECARD_COLUMNS,
        scorecard_status("p50").alias("p50_status"), scorecard_status("p70").alias("p70_status"),
        scorecard_status("p90").alias("p90_status"), label.alias("date_range")), "day", "api_name")


def _pooled_latencies(spark: SparkSession, data_dir: str, params: ReportParams) -> DataFrame:
    """day, api_name and latency of every usable request of a named endpoint."""
    t = Tables(spark, data_dir)
    reqs, endpoints = zone_requests(t, params, params.scorecard_range, ["ts"],
                                    series_needs_latency=False)
    return (names_of(reqs, endpoints).where(F.col("api_name").isNotNull())
            .select("api_name", local_day("ts", params.tz).alias("day"),
                    usable("latency_us").alias("_lat")))


def pooled_latency_sketches(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT,
                            output: str | None = None) -> DataFrame:
    """A quantile sketch of the pooled latencies of every day and api_name, written as a table.

    Sketches have a bounded size and can be merged (``sketched_percentiles`` with fewer
    keys), so weeks or months follow from the table without reading requests again.
    Columns: day, api_name, sketch.
    """
    pooled = _pooled_latencies(spark, data_dir, params).where(F.col("_lat").isNotNull())
    return written_table(latency_sketches(pooled, ["day", "api_name"], "_lat"), output, "latency-sketches")


def approx_pooled_daily_percentiles(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT,
                                    output: str | None = None) -> DataFrame:
    """``pooled_daily_percentiles`` with a rank error below 1 % of the samples, for very busy names.

    Only p50, p70 and p90 are approximate.  They come from the table of
    ``pooled_latency_sketches``, which is written on the way.
    """
    names = pct_names(DAY_FRACTIONS)
    sketches = pooled_latency_sketches(spark, data_dir, params, output)
    pcts = sketched_percentiles(sketches, ["day", "api_name"], DAY_FRACTIONS, names)
    return order(pcts.select("day", "api_name", *[latency_to_ms(n).alias(n.replace("_us", "")) for n in names],
                             F.col("n").alias("samples")), "day", "api_name")


def pooled_daily_percentiles(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    """Daily p50, p70, p90 per api_name over all its endpoints' requests.

    Unlike the scorecard, which averages per-endpoint percentiles, this pools
    the requests of every endpoint sharing the name before taking the
    percentile.  Columns: day, api_name, p50, p70, p90 (ms), samples.
    """
    named = _pooled_latencies(spark, data_dir, params)
    names = pct_names(DAY_FRACTIONS)
    pcts = exact_percentiles(named, ["day", "api_name"], "_lat", DAY_FRACTIONS, names)
    return order(pcts.select(
        "day", "api_name",
        *[latency_to_ms(n).alias(n.replace("_us", "")) for n in names],
        F.col("n").alias("samples")), "day", "api_name")


def pooled_daily_error_rate(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    """Traffic-weighted daily server error rate per api_name.

    Pools the requests of every endpoint sharing the name, so each endpoint
    weighs by its traffic.  Columns: day, api_name, requests, errors, error_rate.
    """
    t = Tables(spark, data_dir)
    reqs, endpoints = zone_requests(t, params, params.scorecard_range, ["ts", "is_server_error"],
                                    series_needs_latency=False)
    named = names_of(reqs, endpoints).where(F.col("api_name").isNotNull())
    agg = (named.groupBy(local_day("ts", params.tz).alias("day"), "api_name")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count_if(F.coalesce(F.col("is_server_error"), F.lit(False))).alias("errors")))
    return order(agg.withColumn("error_rate", F.lit(100.0) * F.col("errors") / F.col("requests")),
                 "day", "api_name")
