"""Run the three reports for one set of parameters and write each.

``run_reports`` writes the average band report, the percentile band report
and the daily scorecard, each to its own folder as headed CSV (ordered part
files), and returns one row per report with the number of rows written.  A
report with no rows is still written with its header; any failure stops the
run with its cause instead of writing an empty report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latscope.operators.materialize import fresh_path
from latscope.params import DEFAULT, ReportParams
from latscope.plans.band_reports import average_band_report, percentile_band_report
from latscope.plans.scorecards import daily_scorecard
from latscope.sources.sinks import save_report

REPORTS = (("average", average_band_report), ("percentile", percentile_band_report),
           ("daily", daily_scorecard))


def run_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                params: ReportParams = DEFAULT, fmt: str = "csv") -> DataFrame:
    """Write the three reports under ``output_dir``; returns (report, rows)."""
    out = (output_dir or fresh_path(spark, "reports")).rstrip("/")
    written = []
    for name, job in REPORTS:
        path = f"{out}/{name}"
        report = job(spark, data_dir, params, output=path if fmt == "csv" else None)
        if fmt != "csv":
            save_report(report, path, fmt)
        written.append((name, report.count()))
    return spark.createDataFrame(written, "report string, rows long")
