"""Small hand-made tables written as a data folder, for golden tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from latscope.schemas import API_REQUESTS, METRIC_POINTS, METRIC_RESPONSES, SERVICE_METHODS, ZONES

ZONE_ID = 11
OTHER_ZONE_ID = -22


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def write_folder(spark, folder: str, requests=(), methods=None, zones=None, points=(), responses=()):
    zones = zones if zones is not None else [(ZONE_ID, "retail-api"), (OTHER_ZONE_ID, "payments-core")]
    methods = methods if methods is not None else []
    spark.createDataFrame(list(zones), ZONES).write.mode("overwrite").parquet(f"{folder}/zones.parquet")
    spark.createDataFrame(list(methods), SERVICE_METHODS).write.mode("overwrite").parquet(
        f"{folder}/service_methods.parquet")
    spark.createDataFrame(list(requests), API_REQUESTS).write.mode("overwrite").parquet(
        f"{folder}/api_requests.parquet")
    spark.createDataFrame(list(points), METRIC_POINTS).write.mode("overwrite").parquet(
        f"{folder}/metric_points.parquet")
    spark.createDataFrame(list(responses), METRIC_RESPONSES).write.mode("overwrite").parquet(
        f"{folder}/metric_responses.parquet")
    return folder


def method(endpoint_id: str, api_name: str | None, zone_id: int | None = ZONE_ID):
    return (endpoint_id, api_name, "svc", zone_id, ts("2024-01-01 00:00:00"))


def request(rid: int, when: str, endpoint_id: str, latency_us, error: bool | None = False,
            received: str | None = None):
    return (rid, ts(when), endpoint_id, latency_us, 200, error, ts(received or when))
