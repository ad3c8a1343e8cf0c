"""The series list of a report.

The metrics service returns at most a fixed number of series per request,
ordered by display name then id.  ``first_series`` reproduces that choice:
one row per endpoint with data, ordered by api_name in binary (code point)
order with NULL names last, then endpoint_id, numbered from 1.  With a limit,
``orderBy().limit()`` plans as a top-k (each task keeps at most ``limit``
rows), so the numbering window only ever sees ``limit`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def series_order() -> list:
    """api_name ascending (binary, NULLs last), then endpoint_id."""
    return [F.col("api_name").asc_nulls_last(), F.col("endpoint_id").asc()]


def first_series(series: DataFrame, limit: int | None) -> DataFrame:
    """``endpoint_id, api_name, series_rank`` of the first ``limit`` series.

    ``series`` has one row per endpoint (endpoint_id, api_name).  Without a
    limit every series is listed and numbered with a global window, whose
    size is the number of endpoints, not of requests.
    """
    ordered = series.select("endpoint_id", "api_name")
    if limit is not None:
        ordered = ordered.orderBy(*series_order()).limit(int(limit))
    rank = F.row_number().over(Window.orderBy(*series_order())).cast("int")
    return ordered.select("endpoint_id", "api_name", rank.alias("series_rank"))


def keep_series(df: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``df`` whose endpoint is among ``kept``."""
    return df.join(kept.select("endpoint_id"), "endpoint_id", "left_semi")
