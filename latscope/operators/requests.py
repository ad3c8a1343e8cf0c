"""Scoping and cleaning of request rows.

Requests are delivered at least once; copies of one request are identical in
every column.  Because copies are identical, filtering before deduplication
gives the same rows as filtering after it, and it is much cheaper: the range
filter reaches the Parquet scan and the deduplication shuffle only moves rows
in scope.  The plans therefore always filter first, then deduplicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latscope.functions import utc_bounds


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    An aggregation on request_id that combines copies before the shuffle; the
    key is close to unique, so no partition is skewed.
    """
    return requests.dropDuplicates(["request_id"])


def in_utc_range(df: DataFrame, lo, hi, col: str = "ts") -> DataFrame:
    """Rows whose ``col`` lies in ``[lo, hi)``."""
    return df.where((F.col(col) >= lo) & (F.col(col) < hi))


def in_local_range(df: DataFrame, local_range: tuple[dt.datetime, dt.datetime], tz: str,
                   col: str = "ts") -> DataFrame:
    """Rows whose UTC ``col`` falls in a local ``[start, end)`` range.

    The bounds are converted, not the column, so the filter is pushed down.
    """
    lo, hi = utc_bounds(local_range, tz)
    return in_utc_range(df, lo, hi, col)


def zone_endpoints(service_methods: DataFrame, zones: DataFrame, zone_name: str) -> DataFrame:
    """``endpoint_id, api_name`` of the methods in the named zone.

    ``zones`` is a fixed table of a handful of rows, so broadcasting it is
    safe.  Methods with a NULL zone never match.
    """
    zone = F.broadcast(zones.where(F.col("zone_name") == F.lit(zone_name)).select("zone_id"))
    return (service_methods.join(zone, "zone_id", "left_semi")
            .select("endpoint_id", "api_name"))


def zoned_endpoints(service_methods: DataFrame, zones: DataFrame) -> DataFrame:
    """``endpoint_id, api_name, zone_name`` of every method that has a known zone."""
    return (service_methods.where(F.col("zone_id").isNotNull())
            .join(F.broadcast(zones.select("zone_id", "zone_name")), "zone_id")
            .select("endpoint_id", "api_name", "zone_name"))


def requests_in_scope(requests: DataFrame, endpoints: DataFrame,
                      local_range: tuple[dt.datetime, dt.datetime] | None, tz: str,
                      columns: list[str]) -> DataFrame:
    """Distinct requests of ``endpoints`` in a local range, with ``columns``.

    Order: project, range filter (pushed to the scan), semi-join on the
    endpoint list, then deduplicate.  The semi-join's build side is the
    endpoint list; Spark broadcasts it when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and sort-merges otherwise.
    """
    cols = list(dict.fromkeys(["request_id", "endpoint_id", *columns]))
    df = requests.select(*cols)
    if local_range is not None:
        df = in_local_range(df, local_range, tz)
    df = df.join(endpoints.select("endpoint_id"), "endpoint_id", "left_semi")
    return dedupe_requests(df)
