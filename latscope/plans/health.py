"""Traffic and data-quality views over the request log.

These explain what the reports leave out (unknown endpoints, unnamed
endpoints, late rows) and what they pool (shared names), and check the log
against the exported counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latscope.functions import local_day, micros_between, parse_utc_text
from latscope.operators import requests as rq
from latscope.operators.points import distinct_points, finite_value
from latscope.params import DEFAULT, ReportParams
from latscope.sources.sinks import written_table
from latscope.sources.tables import Tables


def orphan_endpoint_requests(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    """Requests whose endpoint has no service_methods row, per endpoint and local day.

    Columns: endpoint_id, day, requests, first_ts, last_ts.
    """
    t = Tables(spark, data_dir)
    reqs = t.api_requests.select("request_id", "endpoint_id", "ts").join(
        t.service_methods.select("endpoint_id"), "endpoint_id", "left_anti")
    return (rq.dedupe_requests(reqs)
            .groupBy("endpoint_id", local_day("ts", params.tz).alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"))
            .orderBy("endpoint_id", "day"))


def late_requests(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT,
                  late_after_s: float = 3600.0) -> DataFrame:
    """Per local day of request start: requests, those received over an hour late, max delay.

    Columns: day, requests, late, max_delay_s (seconds with microseconds).
    """
    t = Tables(spark, data_dir)
    reqs = rq.dedupe_requests(t.api_requests.select("request_id", "ts", "received_ts"))
    delay_us = micros_between("ts", "received_ts")
    return (reqs.select(local_day("ts", params.tz).alias("day"), (delay_us / 1e6).alias("_d"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("_d") > F.lit(late_after_s)).alias("late"),
                 F.max("_d").alias("max_delay_s"))
            .orderBy("day"))


def unnamed_endpoints(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    """Traffic of endpoints whose display name is NULL (an empty name is a name).

    Columns: endpoint_id, zone_id, requests, days.
    """
    t = Tables(spark, data_dir)
    unnamed = t.service_methods.where(F.col("api_name").isNull()).select("endpoint_id", "zone_id")
    reqs = rq.dedupe_requests(t.api_requests.select("request_id", "endpoint_id", "ts")
                              .join(unnamed.select("endpoint_id"), "endpoint_id", "left_semi"))
    agg = (reqs.groupBy("endpoint_id")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count_distinct(local_day("ts", params.tz)).alias("days")))
    return agg.join(unnamed, "endpoint_id").select("endpoint_id", "zone_id", "requests", "days") \
              .orderBy("endpoint_id")


def shared_api_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display names held by two or more endpoints, whose figures reports pool.

    Columns: api_name, endpoints, zones, endpoint_ids (sorted, binary order).
    """
    t = Tables(spark, data_dir)
    return (t.service_methods.where(F.col("api_name").isNotNull())
            .groupBy("api_name")
            .agg(F.count_distinct("endpoint_id").alias("endpoints"),
                 F.count_distinct("zone_id").alias("zones"),
                 F.sort_array(F.collect_set("endpoint_id")).alias("endpoint_ids"))
            .where(F.col("endpoints") >= 2)
            .orderBy("api_name"))


def busiest_endpoints(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT,
                      top: int = 5) -> DataFrame:
    """Per local day, the ``top`` endpoints by requests and their share of the day.

    Ties go to the smaller endpoint_id.  Columns: day, rank, endpoint_id,
    api_name, requests, share.  The ranking window runs over (day, endpoint)
    counts, one row per endpoint and day, not over requests.
    """
    t = Tables(spark, data_dir)
    reqs = rq.dedupe_requests(t.api_requests.select("request_id", "endpoint_id", "ts"))
    counts = (reqs.groupBy(local_day("ts", params.tz).alias("day"), "endpoint_id")
              .agg(F.count(F.lit(1)).alias("requests")))
    by_day = Window.partitionBy("day")
    ranked = (counts
              .withColumn("share", F.col("requests") / F.sum("requests").over(by_day))
              .withColumn("rank", F.row_number().over(
                  by_day.orderBy(F.col("requests").desc(), F.col("endpoint_id").asc())).cast("int"))
              .where(F.col("rank") <= top))
    return (ranked.join(t.service_methods.select("endpoint_id", "api_name"), "endpoint_id", "left")
            .select("day", "rank", "endpoint_id", "api_name", "requests", "share")
            .orderBy("day", "rank"))


def reconcile_request_counts(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT) -> DataFrame:
    """Logged requests against exported daily request counts, per endpoint and local day.

    Columns: endpoint_id, day, logged, exported, difference (exported - logged).
    """
    t = Tables(spark, data_dir)
    logged = (rq.dedupe_requests(t.api_requests.select("request_id", "endpoint_id", "ts"))
              .groupBy("endpoint_id", local_day("ts", params.tz).alias("day"))
              .agg(F.count(F.lit(1)).alias("logged")))
    pts = distinct_points(t.metric_points.where(
        (F.col("metric_id") == "service.method.request_count:sum") & (F.col("resolution") == "1d")))
    exported = (pts.select("endpoint_id", local_day(parse_utc_text("time"), params.tz).alias("day"),
                           finite_value("value").alias("v"))
                .groupBy("endpoint_id", "day").agg(F.sum("v").alias("exported")))
    both = logged.join(exported, ["endpoint_id", "day"], "full_outer")
    return both.select("endpoint_id", "day", "logged", "exported",
                       (F.col("exported") - F.col("logged")).alias("difference")) \
               .orderBy("endpoint_id", "day")


REASONS = ("unknown_endpoint", "missing_latency", "negative_latency", "missing_error_flag")


def split_requests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Raw requests split into (clean rows, bad rows with their first reason).

    Of the copies of one request_id, one is judged and every further copy is
    a 'duplicate'.  Copies are numbered with a window over request_id, whose
    groups are the handful of copies of one request.  The endpoint check is a
    left join to the method ids (broadcast when small).
    """
    t = Tables(spark, data_dir)
    known = t.service_methods.select("endpoint_id", F.lit(True).alias("_known"))
    copy_no = F.row_number().over(Window.partitionBy("request_id").orderBy(F.lit(1)))
    reqs = t.api_requests.join(known, "endpoint_id", "left").withColumn("_copy", copy_no)
    lat = F.col("latency_us")
    reason = (F.when(F.col("_copy") > 1, "duplicate")
              .when(F.col("_known").isNull(), "unknown_endpoint")
              .when(lat.isNull() | F.isnan(lat), "missing_latency")
              .when(lat < 0, "negative_latency")
              .when(F.col("is_server_error").isNull(), "missing_error_flag"))
    judged = reqs.withColumn("reason", reason)
    cols = ["request_id", "ts", "endpoint_id", "latency_us", "status_code", "is_server_error", "received_ts"]
    clean = judged.where(F.col("reason").isNull()).select(*cols)
    bad = judged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return clean, bad


def validate_requests(spark: SparkSession, data_dir: str, clean_output: str | None = None,
                      quarantine_output: str | None = None) -> DataFrame:
    """Bad request rows with the first reason each fails: request_id, reason.

    The clean rows and the quarantine (all columns plus reason) are
    written as tables.
    """
    clean, bad = split_requests(spark, data_dir)
    written_table(clean, clean_output, "clean-requests")
    return written_table(bad, quarantine_output, "bad-requests").select("request_id", "reason")
