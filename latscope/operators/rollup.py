"""Requests to metric points.

A metric point is one (endpoint, bucket) with the counts and latency
statistics of its requests.  Counts and the mean are ordinary hash
aggregates with map-side partial aggregation, so a busy endpoint costs one
partial row per map task.  Percentiles come from ``exact_percentiles`` (or
``approx_percentiles``), which split busy groups across tasks.  The two
results have one row per key and are joined on the key; the name lookup is
joined after aggregating, on the much smaller point table.

One-minute points are made otherwise: most minutes of an endpoint have few
requests, so these are brought together once and everything is worked out there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from latscope.functions import local_day, minute_bucket, usable
from latscope.operators.quantiles import approx_percentiles, exact_percentiles, ranked_percentile
from latscope.operators.requests import dedupe_requests

MINUTE_FRACTIONS = (0.5, 0.75, 0.95)
DAY_FRACTIONS = (0.5, 0.7, 0.9)
MINUTE = ("endpoint_id", "bucket_ts")


def pct_names(fractions: Sequence[float], suffix: str = "_us") -> list[str]:
    """``[0.5, 0.75]`` -> ``['p50_us', 'p75_us']``."""
    return [f"p{round(p * 100)}{suffix}" for p in fractions]


def with_bucket(requests: DataFrame, bucket: str, tz: str = "Asia/Jakarta") -> DataFrame:
    """Add the bucket column: ``bucket_ts`` (UTC minute) or ``day`` (local date)."""
    if bucket == "bucket_ts":
        return requests.withColumn("bucket_ts", minute_bucket("ts"))
    if bucket == "day":
        return requests.withColumn("day", local_day("ts", tz))
    raise ValueError(f"unknown bucket {bucket!r}")


def count_columns(latency: Column) -> list[Column]:
    """requests, errors and latency_count; a NULL server-error flag counts as not an error."""
    return [F.count(F.lit(1)).alias("requests"),
            F.count_if(F.coalesce(F.col("is_server_error"), F.lit(False))).alias("errors"),
            F.count(latency).alias("latency_count")]


def with_error_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("error_rate", F.lit(100.0) * F.col("errors") / F.col("requests"))


def request_counts(requests: DataFrame, keys: Sequence[str], with_mean: bool = True) -> DataFrame:
    """requests, errors, error_rate, latency_count (and avg_us) per key."""
    lat = usable("latency_us")
    return with_error_rate(requests.groupBy(*keys).agg(
        *count_columns(lat), *([F.avg(lat).alias("avg_us")] if with_mean else [])))


def latency_percentiles(requests: DataFrame, keys: Sequence[str], fractions: Sequence[float],
                        names: Sequence[str], approx: bool = False,
                        accuracy: int = 1000) -> DataFrame:
    """Percentiles of the usable latencies per key (keys, n, names...)."""
    values = requests.select(*keys, usable("latency_us").alias("_lat"))
    if approx:
        return approx_percentiles(values, keys, "_lat", fractions, names, accuracy)
    return exact_percentiles(values, keys, "_lat", fractions, names)


def rollup_points(requests: DataFrame, keys: Sequence[str], fractions: Sequence[float],
                  with_mean: bool, approx: bool = False) -> DataFrame:
    """Counts, mean and percentiles per key; keys with no usable latency keep NULLs."""
    names = pct_names(fractions)
    counts = request_counts(requests, keys, with_mean)
    pcts = latency_percentiles(requests, keys, fractions, names, approx).drop("n")
    return counts.join(pcts, list(keys), "left")


def _minute_order() -> WindowSpec:
    return Window.partitionBy(*MINUTE).orderBy(F.col("_lat").asc_nulls_last(), "request_id")


def requests_by_minute(requests: DataFrame, *columns: str) -> DataFrame:
    """Each request once, brought together by endpoint and UTC minute in a single shuffle.

    Copies of a request are identical, so they meet in their minute, side by side once
    it is sorted by latency.  Sorting spills to disk if need be; no minute is held in memory.
    Columns: endpoint_id, bucket_ts, request_id, _lat (the usable latency), ``columns``.
    """
    rows = with_bucket(requests, "bucket_ts").select(
        *MINUTE, "request_id", usable("latency_us").alias("_lat"), *columns).repartition(*MINUTE)
    place, before = F.row_number().over(_minute_order()), F.lag("request_id").over(_minute_order())
    return (rows.withColumn("_copy", (place > 1) & before.eqNullSafe(F.col("request_id")))
            .where(~F.col("_copy")).drop("_copy"))


def minute_statistics(requests: DataFrame) -> DataFrame:
    """Counts, mean and exact percentiles per endpoint and UTC minute; copies of a request count once."""
    ranked = (requests_by_minute(requests, "is_server_error")
              .withColumn("_rank", F.row_number().over(_minute_order()) - 1)
              .withColumn("_n", F.count("_lat").over(Window.partitionBy(*MINUTE))))
    return with_error_rate(ranked.groupBy(*MINUTE).agg(
        *count_columns(F.col("_lat")), F.avg("_lat").alias("avg_us"),
        *[ranked_percentile("_lat", "_rank", "_n", p).alias(name)
          for p, name in zip(MINUTE_FRACTIONS, pct_names(MINUTE_FRACTIONS))]))


def minute_points(requests: DataFrame, service_methods: DataFrame | None = None,
                  approx: bool = False) -> DataFrame:
    """One-minute metric points per endpoint; copies of a request count once.

    Columns: endpoint_id, bucket_ts, api_name, requests, errors, error_rate,
    latency_count, avg_us, p50_us, p75_us, p95_us.  Endpoints unknown to
    ``service_methods`` are kept with a NULL name.
    """
    if approx:
        pts = rollup_points(with_bucket(dedupe_requests(requests), "bucket_ts"), MINUTE,
                            MINUTE_FRACTIONS, True, approx)
    else:
        pts = minute_statistics(requests)
    if service_methods is not None:
        pts = pts.join(service_methods.select("endpoint_id", "api_name"), "endpoint_id", "left")
    else:
        pts = pts.withColumn("api_name", F.lit(None).cast("string"))
    return pts.select("endpoint_id", "bucket_ts", "api_name", "requests", "errors", "error_rate",
                      "latency_count", "avg_us", *pct_names(MINUTE_FRACTIONS))


def daily_points(requests: DataFrame, service_methods: DataFrame | None, tz: str,
                 approx: bool = False) -> DataFrame:
    """Local-day metric points per endpoint from distinct requests.

    Percentiles are taken over the day's requests, never over finer buckets.
    Columns: endpoint_id, day, api_name, requests, errors, error_rate,
    latency_count, p50_us, p70_us, p90_us.
    """
    keyed = with_bucket(requests, "day", tz)
    pts = rollup_points(keyed, ["endpoint_id", "day"], DAY_FRACTIONS, False, approx)
    if service_methods is not None:
        pts = pts.join(service_methods.select("endpoint_id", "api_name"), "endpoint_id", "left")
    else:
        pts = pts.withColumn("api_name", F.lit(None).cast("string"))
    return pts.select("endpoint_id", "day", "api_name", "requests", "errors", "error_rate",
                      "latency_count", *pct_names(DAY_FRACTIONS))


def minute_means(requests: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Mean usable latency per (endpoint, UTC minute); minutes without one are dropped.

    The cheap path of the average band reports: one partial hash aggregate.
    """
    keyed = with_bucket(requests, "bucket_ts")
    lat = usable("latency_us")
    return (keyed.groupBy("endpoint_id", "bucket_ts", *extra_keys)
            .agg(F.avg(lat).alias("avg_us"))
            .where(F.col("avg_us").isNotNull()))
