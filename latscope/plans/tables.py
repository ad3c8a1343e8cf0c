"""Tables maintained a day at a time.

``daily_scorecard_table`` keeps the scorecard of every zone partitioned by
local day; ``minute_points_table`` keeps the one-minute points partitioned by
UTC date.  Each run computes the days it is given (by default every day of
the table's span that is not yet committed), adds their rows under a run id of
their own, and then records the days with that id in a small commit log next to
the table.  Readers see the last committed run of each day.  So rerunning a day
replaces all its rows, also when none are left, and a stopped run leaves nothing
visible: the next run redoes its days and never doubles one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latscope.functions import ntz_literal
from latscope.operators.materialize import fresh_path
from latscope.operators.requests import dedupe_requests, in_local_range, in_utc_range, zoned_endpoints
from latscope.operators.rollup import daily_points, minute_points
from latscope.operators.scorecard import scorecard_from_points
from latscope.params import DEFAULT, ReportParams
from latscope.schemas import MINUTE_POINTS
from latscope.sources.sinks import append_table, read_table
from latscope.sources.tables import Tables

SCORECARD_SPAN = (dt.date(2024, 9, 1), dt.date(2024, 9, 28))
MINUTE_SPAN = (dt.date(2024, 8, 31), dt.date(2024, 9, 28))
SCORECARD_ROWS = ("zone_name string, api_name string, p50 double, p70 double, p90 double, error_rate string, "
                  "total_requests long")
MINUTE_ROWS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MINUTE_POINTS.fields)


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _commit_log(table_path: str) -> str:
    return table_path.rstrip("/") + "_commits"


def committed_runs(spark: SparkSession, table_path: str) -> dict[dt.date, str]:
    """The last committed run of each complete day (one row a day, however large the table)."""
    log = read_table(spark, _commit_log(table_path), "day date, run string, committed_ts timestamp")
    return {r["day"]: r["run"] for r in log.groupBy("day").agg(F.max_by("run", "committed_ts").alias("run")).collect()}


def _commit(spark: SparkSession, table_path: str, days: Sequence[dt.date], run: str) -> None:
    log = spark.createDataFrame([(d, run) for d in days], "day date, run string")
    append_table(log.withColumn("committed_ts", F.current_timestamp()).coalesce(1), _commit_log(table_path))


def maintain(spark: SparkSession, table_path: str, compute, days: Iterable[dt.date],
             partition_col: str, rerun: bool = False, days_per_job: int = 1) -> list[dt.date]:
    """Compute and replace the given days; returns the days written.

    ``compute(days)`` returns the rows of those days with ``partition_col``.
    Committed days are skipped unless ``rerun``.  Days are written in groups
    of ``days_per_job``; each group is one write followed by its commit.
    """
    done = {} if rerun else committed_runs(spark, table_path)
    todo = [d for d in days if d not in done]
    for i in range(0, len(todo), days_per_job):
        group, run = todo[i:i + days_per_job], uuid.uuid4().hex
        append_table(compute(group).withColumn("run", F.lit(run)), table_path, [partition_col, "run"])
        _commit(spark, table_path, group, run)
    return todo


def maintained(spark: SparkSession, table_path: str, columns: str, partition_col: str) -> DataFrame:
    """The rows of each day's last committed run; only their partitions are read."""
    current = [f"{day} {run}" for day, run in committed_runs(spark, table_path).items()]
    rows = read_table(spark, table_path, f"{columns}, {partition_col} date, run string")
    return rows.where(F.concat_ws(" ", F.col(partition_col).cast("string"), "run").isin(current)).drop("run")


def scorecard_days(t: Tables, days: Sequence[dt.date], params: ReportParams) -> DataFrame:
    """The scorecard of every zone for the given local days (zone_name, day, api_name, ...)."""
    endpoints = zoned_endpoints(t.service_methods, t.zones)
    reqs = t.api_requests.select("request_id", "endpoint_id", "ts", "latency_us", "is_server_error")
    span = (dt.datetime.combine(min(days), dt.time()),
            dt.datetime.combine(max(days) + dt.timedelta(days=1), dt.time()))
    reqs = in_local_range(reqs, span, params.tz).join(endpoints.select("endpoint_id"), "endpoint_id",
                                                     "left_semi")
    points = daily_points(dedupe_requests(reqs), None, params.tz).drop("api_name") \
        .where(F.col("day").isin(*days))
    named = points.join(endpoints, "endpoint_id")
    return scorecard_from_points(named, ["zone_name", "day", "api_name"])


def daily_scorecard_table(spark: SparkSession, data_dir: str, table_path: str | None = None,
                          days: Iterable[dt.date] | None = None, params: ReportParams = DEFAULT,
                          rerun: bool = False, days_per_job: int = 1) -> DataFrame:
    """Maintain the all-zone daily scorecard table and return its contents.

    Columns: zone_name, day, api_name, p50, p70, p90, error_rate,
    total_requests; partitioned by day.
    """
    t = Tables(spark, data_dir)
    path = table_path or fresh_path(spark, "daily_scorecard_table")
    span = list(days) if days is not None else days_between(*SCORECARD_SPAN)
    maintain(spark, path, lambda group: scorecard_days(t, group, params), span, "day", rerun,
             days_per_job)
    return maintained(spark, path, SCORECARD_ROWS, "day").select(
        "zone_name", "day", "api_name", "p50", "p70", "p90", "error_rate", "total_requests")


def minute_points_days(t: Tables, days: Sequence[dt.date]) -> DataFrame:
    """One-minute points of the given UTC dates, with a ``bucket_date`` column."""
    lo = ntz_literal(min(days))
    hi = ntz_literal(max(days) + dt.timedelta(days=1))
    reqs = in_utc_range(t.api_requests.select("request_id", "endpoint_id", "ts", "latency_us",
                                              "is_server_error"), lo, hi)
    pts = minute_points(reqs, t.service_methods)
    return pts.withColumn("bucket_date", F.to_date("bucket_ts")).where(F.col("bucket_date").isin(*days))


def minute_points_table(spark: SparkSession, data_dir: str, table_path: str | None = None,
                        days: Iterable[dt.date] | None = None, rerun: bool = False,
                        days_per_job: int = 1) -> DataFrame:
    """Maintain the one-minute points table, partitioned by UTC date, and return it.

    A late request is folded in by rerunning its date.
    """
    t = Tables(spark, data_dir)
    path = table_path or fresh_path(spark, "minute_points_table")
    span = list(days) if days is not None else days_between(*MINUTE_SPAN)
    maintain(spark, path, lambda group: minute_points_days(t, group), span, "bucket_date", rerun,
             days_per_job)
    return maintained(spark, path, MINUTE_ROWS, "bucket_date").drop("bucket_date")
