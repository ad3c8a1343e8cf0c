"""How services behave under load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latscope.functions import usable
from latscope.operators.load import with_in_flight
from latscope.operators.materialize import stored
from latscope.operators.quantiles import exact_percentiles
from latscope.operators.requests import dedupe_requests
from latscope.sources.tables import Tables


def latency_under_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency and error rate of each service by the number of requests it serves at once.

    Shows the load at which a service degrades.  Requests without a usable latency or
    a known endpoint are left out.  Columns: service_name, in_flight, requests,
    error_rate (percent), p50_us, p70_us, p90_us.
    """
    t = Tables(spark, data_dir)
    reqs = (dedupe_requests(t.api_requests.select("request_id", "endpoint_id", "ts", "latency_us", "is_server_error"))
            .withColumn("latency_us", usable("latency_us")))
    served = (reqs.join(t.service_methods.select("endpoint_id", "service_name"), "endpoint_id")
              .select("service_name", "ts", "latency_us", F.coalesce("is_server_error", F.lit(False)).alias("failed")))
    # Three aggregations read the counted requests, so they are written once.
    loaded = stored(with_in_flight(served, "service_name").drop("ts"), "requests-in-flight")
    keys = ["service_name", "in_flight"]
    errors = loaded.groupBy(*keys).agg((F.count_if("failed") * 100.0 / F.count(F.lit(1))).alias("error_rate"))
    pcts = exact_percentiles(loaded, keys, "latency_us", [0.5, 0.7, 0.9], ["p50_us", "p70_us", "p90_us"])
    return pcts.join(errors, keys).select(*keys, F.col("n").alias("requests"), "error_rate", "p50_us", "p70_us", "p90_us")
