"""Schemas of the input tables and of the metric points the roll-ups emit."""

from pyspark.sql import types as T

ZONES = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("zone_name", T.StringType()),
])

SERVICE_METHODS = T.StructType([
    T.StructField("endpoint_id", T.StringType()),
    T.StructField("api_name", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("first_seen", T.TimestampNTZType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("endpoint_id", T.StringType()),
    T.StructField("latency_us", T.DoubleType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("is_server_error", T.BooleanType()),
    T.StructField("received_ts", T.TimestampNTZType()),
])

METRIC_POINTS = T.StructType([
    T.StructField("metric_id", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("endpoint_id", T.StringType()),
    T.StructField("api_name", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

METRIC_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("metric_id", T.StringType()),
    T.StructField("resolution", T.StringType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("range_from", T.StringType()),
    T.StructField("range_to", T.StringType()),
    T.StructField("fetched_ts", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

# The five columns of one line of an exported metric CSV, in file order.
METRIC_CSV = T.StructType([
    T.StructField("metricId", T.StringType()),
    T.StructField("dt.entity.service_method", T.StringType()),
    T.StructField("dt.entity.service_method.name", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Header line of a metric CSV, as the metrics service writes it.
METRIC_CSV_HEADER = "metricId,dt.entity.service_method,dt.entity.service_method.name,time,value"

TABLES = {
    "zones": ZONES,
    "service_methods": SERVICE_METHODS,
    "api_requests": API_REQUESTS,
    "metric_points": METRIC_POINTS,
    "metric_responses": METRIC_RESPONSES,
}

MINUTE_POINTS = T.StructType([
    T.StructField("endpoint_id", T.StringType()),
    T.StructField("bucket_ts", T.TimestampNTZType()),
    T.StructField("api_name", T.StringType()),
    T.StructField("requests", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("error_rate", T.DoubleType()),
    T.StructField("latency_count", T.LongType()),
    T.StructField("avg_us", T.DoubleType()),
    T.StructField("p50_us", T.DoubleType()),
    T.StructField("p75_us", T.DoubleType()),
    T.StructField("p95_us", T.DoubleType()),
])

DAY_POINTS = T.StructType([
    T.StructField("endpoint_id", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("api_name", T.StringType()),
    T.StructField("requests", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("error_rate", T.DoubleType()),
    T.StructField("latency_count", T.LongType()),
    T.StructField("p50_us", T.DoubleType()),
    T.StructField("p70_us", T.DoubleType()),
    T.StructField("p90_us", T.DoubleType()),
])
