"""Shared front end of the request-based reports: zone, range, dedupe, limit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latscope.functions import usable
from latscope.operators.requests import requests_in_scope, zone_endpoints
from latscope.operators.series import first_series, keep_series
from latscope.params import ReportParams
from latscope.sources.tables import Tables


def zone_requests(t: Tables, params: ReportParams, local_range: tuple[dt.datetime, dt.datetime],
                  columns: list[str], series_needs_latency: bool = True) -> tuple[DataFrame, DataFrame]:
    """Distinct in-range requests of the zone, and the zone's endpoints with names.

    With ``params.series_limit`` set, only the first N series (by name, then
    id) keep their requests.  A series is an endpoint with a usable latency in
    range, or with any request when ``series_needs_latency`` is False.
    """
    endpoints = zone_endpoints(t.service_methods, t.zones, params.zone_name)
    cols = list(dict.fromkeys([*columns, "latency_us"]))
    reqs = requests_in_scope(t.api_requests, endpoints, local_range, params.tz, cols)
    if params.series_limit is not None:
        kept = series_of(reqs, endpoints, params.series_limit, series_needs_latency)
        reqs = keep_series(reqs, kept)
    return reqs, endpoints


def series_of(reqs: DataFrame, endpoints: DataFrame, limit: int | None,
              needs_latency: bool = True) -> DataFrame:
    """Ranked series (endpoint_id, api_name, series_rank) of scoped requests."""
    src = reqs.where(usable("latency_us").isNotNull()) if needs_latency else reqs
    present = src.select("endpoint_id").distinct()
    series = present.join(endpoints.select("endpoint_id", "api_name"), "endpoint_id")
    return first_series(series, limit)


def names_of(points: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Attach api_name to endpoint-keyed points (inner: points are already scoped)."""
    return points.join(endpoints.select("endpoint_id", "api_name"), "endpoint_id")


def order(df: DataFrame, *cols: str) -> DataFrame:
    return df.orderBy(*[F.col(c).asc() for c in cols])
