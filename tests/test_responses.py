"""Response parsing against Python's csv module, and on made-up payloads."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

import pytest

from builders import write_folder
from latscope.plans import responses

_DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
_TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _brute_force(rows):
    """Expected (points, bad line counts) with the csv module, one response at a time."""
    latest = {}
    for r in rows:
        if r["http_status"] != 200:
            continue
        key = (r["metric_id"], r["resolution"], r["zone_id"], r["range_from"], r["range_to"])
        rank = (r["fetched_ts"], r["response_id"])
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, r)
    chosen = {v[1]["response_id"] for v in latest.values()}
    points, bad = [], {}
    for r in rows:
        if r["http_status"] != 200:
            continue
        for i, line in enumerate(re.split(r"\r?\n", r["payload"])):
            if i == 0 or line == "":
                continue
            fields = next(csv.reader(io.StringIO(line), quotechar='"', doublequote=True, strict=True), None) \
                if line.count('"') % 2 == 0 else None
            ok = fields is not None and len(fields) == 5 and bool(_TIME.match(fields[3]))
            if ok:
                try:
                    dt.datetime.strptime(fields[3], "%Y-%m-%d %H:%M:%S")
                except ValueError:
                    ok = False
            ok = ok and (fields[4] in ("", "NaN") or bool(_DECIMAL.match(fields[4])))
            if not ok:
                bad[r["response_id"]] = bad.get(r["response_id"], 0) + 1
            elif r["response_id"] in chosen:
                value = None if fields[4] in ("", "NaN") else float(fields[4])
                points.append((r["response_id"], i + 1, r["resolution"], fields[0], fields[1],
                               fields[2] or None, dt.datetime.strptime(fields[3], "%Y-%m-%d %H:%M:%S"), value))
    return points, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_csv_module(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{data_dir}/metric_responses.parquet").collect()
    expected, bad = _brute_force(rows)
    got = [tuple(r) for r in responses.ingest_metric_responses(spark, data_dir).collect()]
    assert sorted(got) == sorted(expected)
    failures = {r["response_id"]: r for r in responses.response_failures(spark, data_dir).collect()}
    for rid, n in bad.items():
        assert failures[rid]["bad_lines"] == n
    for r in rows:
        if r["http_status"] != 200:
            assert failures[r["response_id"]]["bad_lines"] is None


def test_made_up_payloads(spark, workdir):
    header = "metricId,dt.entity.service_method,dt.entity.service_method.name,time,value"
    body = "\r\n".join([
        header,
        'm,EP-1,"GET /a, b ""quoted""",2024-09-01 00:00:00,12.5',
        "m,EP-1,,2024-09-01 00:01:00,",
        "m,EP-1,/x,2024-09-01 00:02:00,NaN",
        "m,EP-1,/x,2024-09-01 00:03",            # cut short
        "m,EP-1,/x,2024-13-01 00:04:00,1",       # no such month
        "m,EP-1,/x,2024-09-01 00:05:00,abc",     # not a number
        "",
        "m,EP-1,/x,2024-09-01 00:06:00,1,extra",  # six fields
        "",
    ])
    fetched = dt.datetime(2024, 9, 2)
    resp = [
        (1, "m", "1m", 7, "2024-09-01T00:00:00", "2024-09-02T00:00:00", fetched, 200, body),
        (2, "m", "1m", 7, "2024-09-01T00:00:00", "2024-09-02T00:00:00", fetched - dt.timedelta(hours=1), 200,
         header + "\nm,EP-9,/old,2024-09-01 00:00:00,1"),
        (3, "m", "1d", 7, "2024-09-01T00:00:00", "2024-09-17T00:00:00", fetched, 503,
         '{"error":{"code":503,"message":"Service temporarily unavailable"}}'),
    ]
    folder = write_folder(spark, workdir, responses=resp)
    got = [tuple(r) for r in responses.ingest_metric_responses(spark, folder).orderBy("line_no").collect()]
    assert got == [
        (1, 2, "1m", "m", "EP-1", 'GET /a, b "quoted"', dt.datetime(2024, 9, 1, 0, 0), 12.5),
        (1, 3, "1m", "m", "EP-1", None, dt.datetime(2024, 9, 1, 0, 1), None),
        (1, 4, "1m", "m", "EP-1", "/x", dt.datetime(2024, 9, 1, 0, 2), None),
    ]
    fails = {r["response_id"]: (r["bad_lines"], r["error_message"])
             for r in responses.response_failures(spark, folder).collect()}
    assert fails == {1: (4, None), 3: (None, "Service temporarily unavailable")}
