"""Run reference SQL in DuckDB over a data folder's Parquet tables."""

from __future__ import annotations

import duckdb

TABLES = ("api_requests", "service_methods", "zones", "metric_points", "metric_responses")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.execute(sql)
    cols = [c[0] for c in rel.description]
    return cols, rel.fetchall()
