"""Raw metrics-service responses to typed metric points.

``ingest_metric_responses`` keeps the latest successful copy of each fetch,
parses its CSV body and returns one point per good line; bad lines go to a
quarantine and failed fetches are kept apart.  ``response_failures`` lists
the fetches worth fetching again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latscope.sources.responses import (
    bad_lines,
    error_message,
    good_points,
    latest_successful,
    parse_lines,
    payload_lines,
)
from latscope.sources.sinks import written_table
from latscope.sources.tables import Tables


def parse_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(points, bad lines, failed fetches) of a response table."""
    parsed = parse_lines(payload_lines(latest_successful(responses)))
    failed = responses.where(F.col("http_status") != 200).drop("payload")
    return good_points(parsed), bad_lines(parsed), failed


def ingest_metric_responses(spark: SparkSession, data_dir: str, points_output: str | None = None,
                            quarantine_output: str | None = None,
                            failed_output: str | None = None) -> DataFrame:
    """Typed points of the good CSV lines of the latest successful copy of each fetch.

    Columns: response_id, line_no, resolution, metric_id, endpoint_id,
    api_name, bucket_ts, value.  The points, the bad lines
    (response_id, line_no, raw) and the failed fetches are written as tables.
    """
    t = Tables(spark, data_dir)
    points, bad, failed = parse_responses(t.metric_responses)
    written_table(bad, quarantine_output, "bad-lines")
    written_table(failed, failed_output, "failed-fetches")
    return written_table(points, points_output, "points")


def response_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches that failed (non-200) or returned unparsable lines, superseded copies included.

    Columns: response_id, metric_id, zone_id, range_from, range_to,
    http_status, bad_lines (NULL for failed fetches), error_message (NULL for
    200 responses).
    """
    t = Tables(spark, data_dir)
    responses = t.metric_responses
    meta = ["response_id", "metric_id", "zone_id", "range_from", "range_to", "http_status"]
    failed = responses.where(F.col("http_status") != 200).select(
        *meta, F.lit(None).cast("long").alias("bad_lines"), error_message(F.col("payload")).alias("error_message"))
    ok = responses.where(F.col("http_status") == 200)
    counts = (bad_lines(parse_lines(payload_lines(ok))).groupBy("response_id")
              .agg(F.count(F.lit(1)).alias("bad_lines")))
    unparsable = ok.select(*meta).join(counts, "response_id").select(
        *meta, "bad_lines", F.lit(None).cast("string").alias("error_message"))
    return failed.unionByName(unparsable).orderBy("response_id")
