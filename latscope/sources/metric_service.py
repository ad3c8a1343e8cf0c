"""A parallel read of metric series from a metrics service.

What to fetch is a table: one row per fetch, with its metric, zone, resolution and
local time range.  ``slice_plan`` cuts every range into time slices, longer ones
for coarser series, and writes the URL of each; ``fetch_slices`` fetches all of
them in the tasks of one plan and parses the bodies with the same Spark CSV
pipeline as stored responses.  A failed fetch is retried by Spark's task retry,
then fails the job with its cause.  To fetch less, filter the fetches or the slices.

The URL is a template with the placeholders ``{metric}``, ``{zone}``,
``{resolution}``, ``{from}`` and ``{to}``; the bounds are UTC text
``yyyy-MM-ddTHH:mm:ssZ``.  Headers (for example an API token) travel with the tasks,
never with the data.
"""

from __future__ import annotations

import sys
import urllib.request
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latscope.functions import local_to_utc
from latscope.sources.responses import FETCH_KEY, good_points, parse_lines, payload_lines

#: How much time a slice covers at each resolution: an hour of minutes, a month of days.
SLICE_LENGTHS = {"1m": "1 hour", "1d": "30 days"}


def slice_plan(fetches: DataFrame, url: str, tz: str = "Asia/Jakarta",
               lengths: Mapping[str, str] = SLICE_LENGTHS) -> DataFrame:
    """The slices of each fetch: its key columns, slice_from and slice_to (UTC text) and url."""
    def utc(c: str):
        return local_to_utc(F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd'T'HH:mm:ss")), tz)

    whole = fetches.select(*FETCH_KEY, utc("range_from").alias("_lo"), utc("range_to").alias("_hi")).where("_lo < _hi")
    starts = F.lit(None)
    for resolution, length in lengths.items():
        every = F.sequence("_lo", F.col("_hi") - F.expr("INTERVAL 1 SECOND"), F.expr(f"INTERVAL {length}"))
        ends = F.transform(every, lambda t: F.least(t + F.expr(f"INTERVAL {length}"), F.col("_hi")))
        starts = F.when(F.col("resolution") == resolution, F.arrays_zip(every.alias("lo"), ends.alias("hi"))).otherwise(starts)
    slices = whole.withColumn("_slice", F.explode(starts)).select(*FETCH_KEY, *[
        F.date_format(F.col("_slice")[side], "yyyy-MM-dd'T'HH:mm:ss'Z'").alias(name)
        for side, name in (("lo", "slice_from"), ("hi", "slice_to"))])
    address = F.lit(url)
    for place, c in (("metric", "metric_id"), ("zone", "zone_id"), ("resolution", "resolution"),
                     ("from", "slice_from"), ("to", "slice_to")):
        text = F.replace(F.url_encode(F.col(c).cast("string")), F.lit("+"), F.lit("%20"))
        address = F.replace(address, F.lit(f"{{{place}}}"), text)
    return slices.withColumn("url", address)


def fetch_slices(slices: DataFrame, headers: Mapping[str, str] | None = None, timeout: float = 60.0,
                 tasks: int = 64) -> DataFrame:
    """The metric points of all slices, fetched by ``tasks`` tasks.

    Columns: zone_id, resolution, slice_from, metric_id, endpoint_id, api_name, bucket_ts, value.  Bad
    lines are dropped here; ``parse_lines`` exposes them.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                request = urllib.request.Request(row.url, headers=dict(headers or {}))
                with urllib.request.urlopen(request, timeout=timeout) as response:
                    body = response.read().decode("utf-8")
                yield pd.DataFrame({"zone_id": [row.zone_id], "resolution": [row.resolution],
                                    "slice_from": [row.slice_from], "payload": [body]})

    # ship this module's code with the tasks, so executors need not have the package installed
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    bodies = (slices.select("zone_id", "resolution", "slice_from", "url").repartition(tasks, "url")
              .mapInPandas(fetch, "zone_id long, resolution string, slice_from string, payload string"))
    named = bodies.select(F.struct("zone_id", "slice_from").alias("response_id"), "resolution", "payload")
    return good_points(parse_lines(payload_lines(named))).select(
        "response_id.zone_id", "resolution", "response_id.slice_from", "metric_id", "endpoint_id", "api_name", "bucket_ts", "value")


def scan_metric_slices(fetches: DataFrame, url: str, tz: str = "Asia/Jakarta",
                       headers: Mapping[str, str] | None = None) -> DataFrame:
    """The metric points of all fetches, read from the service slice by slice."""
    return fetch_slices(slice_plan(fetches, url, tz), headers)
