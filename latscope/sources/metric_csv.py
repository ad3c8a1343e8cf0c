"""Exported metric CSV files to typed metric points.

Reads headed CSV (the metrics service's export format) with an explicit
five-column schema; the dotted column names become ``metric_id``,
``endpoint_id`` and ``api_name``, ``time`` is parsed as UTC text into
``bucket_ts`` and ``NaN`` or empty values become NULL.  An empty name reads
as NULL; a name such as ``NA`` stays a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latscope.functions import parse_utc_text
from latscope.schemas import METRIC_CSV


def scan_metric_csv(spark: SparkSession, path: str, resolution: str = "1m") -> DataFrame:
    """Columns: metric_id, resolution, endpoint_id, api_name, time, bucket_ts, value."""
    raw = (spark.read.schema(METRIC_CSV).option("header", True).option("quote", '"')
           .option("escape", '"').option("mode", "FAILFAST").option("enforceSchema", False).csv(path))
    value = F.col("value")
    return raw.select(
        F.col("metricId").alias("metric_id"), F.lit(resolution).alias("resolution"),
        F.col("`dt.entity.service_method`").alias("endpoint_id"),
        F.col("`dt.entity.service_method.name`").alias("api_name"),
        F.col("time"), parse_utc_text("time").alias("bucket_ts"),
        F.when(value.isNull() | (value == "NaN"), F.lit(None).cast("double"))
         .otherwise(value.cast("double")).alias("value"))
