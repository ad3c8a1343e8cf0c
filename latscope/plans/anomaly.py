"""Unusual one-minute latencies, judged against each endpoint's own history.

A minute's mean latency is compared with the other minutes of the same
endpoint in the same local hour of day.  The baseline of an (endpoint, hour)
is the quartiles of the log of its minute means, taken with the exact,
skew-safe percentile operator; a minute is flagged when its log mean lies
more than ``k`` interquartile ranges outside the quartiles (Tukey's fences on
a log scale, robust to the outliers being looked for).  Every minute is judged;
``history_minutes`` tells how much history stands behind a judgement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latscope.functions import latency_to_ms, utc_to_local
from latscope.operators.quantiles import exact_percentiles
from latscope.operators.requests import dedupe_requests
from latscope.operators.rollup import minute_means
from latscope.params import DEFAULT, ReportParams
from latscope.sources.tables import Tables


def minute_anomalies(means: DataFrame, tz: str, k: float = 3.0) -> DataFrame:
    """Flag minutes of ``means`` (endpoint_id, bucket_ts, avg_us) outside the fences."""
    pts = (means.withColumn("local_hour", F.hour(utc_to_local("bucket_ts", tz)))
           .withColumn("_log", F.log1p("avg_us")))
    base = exact_percentiles(pts, ["endpoint_id", "local_hour"], "_log", [0.25, 0.5, 0.75],
                             ["_q1", "_q2", "_q3"])
    iqr = F.col("_q3") - F.col("_q1")
    low, high = F.col("_q1") - F.lit(k) * iqr, F.col("_q3") + F.lit(k) * iqr
    judged = pts.join(base, ["endpoint_id", "local_hour"])
    return judged.where((F.col("_log") < low) | (F.col("_log") > high)).select(
        "endpoint_id", "bucket_ts", "local_hour",
        latency_to_ms("avg_us").alias("avg_ms"),
        latency_to_ms(F.expm1("_q2")).alias("typical_ms"),
        F.when(F.col("_log") > high, "slow").otherwise("fast").alias("direction"),
        ((F.col("_log") - F.col("_q2")) / F.when(iqr > 0, iqr)).alias("iqr_distance"),
        F.col("n").alias("history_minutes"))


def latency_anomaly_minutes(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT,
                            k: float = 3.0) -> DataFrame:
    """Unusual minute means of every endpoint over all distinct requests.

    Columns: endpoint_id, bucket_ts, api_name, local_hour, avg_ms,
    typical_ms, direction ('slow' or 'fast'), iqr_distance, history_minutes.
    """
    t = Tables(spark, data_dir)
    reqs = dedupe_requests(t.api_requests.select("request_id", "endpoint_id", "ts", "latency_us"))
    flagged = minute_anomalies(minute_means(reqs), params.tz, k)
    return (flagged.join(t.service_methods.select("endpoint_id", "api_name"), "endpoint_id", "left")
            .select("endpoint_id", "bucket_ts", "api_name", "local_hour", "avg_ms", "typical_ms",
                    "direction", "iqr_distance", "history_minutes")
            .orderBy("endpoint_id", "bucket_ts"))
