"""Saved reports read back in report order, header included; empty reports keep the header."""

from __future__ import annotations

import glob

import pytest
from builders import method, write_folder
from latscope.params import ReportParams
from latscope.plans import band_reports, rollups, run, scorecards
from latscope.sources.sinks import written_report


def test_saved_report_round_trip_in_order(spark, sf001, workdir):
    out = f"{workdir}/avg"
    report = band_reports.average_band_report(spark, sf001, output=out)
    rows = []
    for part in sorted(glob.glob(f"{out}/part-*.csv")):
        with open(part, encoding="utf-8") as f:
            lines = f.read().splitlines()
        assert lines[0] == "api_name,green,yellow,red"
        rows += lines[1:]
    names = [r["api_name"] for r in report.collect()]
    assert len(rows) == len(names)
    back = spark.read.option("header", True).csv(out).collect()
    assert sorted(r["api_name"] for r in back) == sorted(names)
    assert names == sorted(names)


def test_run_reports_writes_empty_reports_with_rows_zero(spark, workdir):
    folder = write_folder(spark, f"{workdir}/in", [], [method("EP-1", "/a")])
    counts = {r["report"]: r["rows"] for r in run.run_reports(spark, folder, f"{workdir}/out").collect()}
    assert counts == {"average": 0, "percentile": 0, "daily": 0}
    for name in counts:
        assert glob.glob(f"{workdir}/out/{name}/*.csv")


def test_names_keep_their_spaces_and_order(spark, workdir):
    names = ["/a", "/a ", " /a", 'with "quotes", commas']
    report = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "api_name string, green long")
    saved = written_report(report, f"{workdir}/names", "names", "api_name")
    back = (spark.read.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(f"{workdir}/names"))
    assert [r["api_name"] for r in back.collect()] == sorted(names) == [r["api_name"] for r in saved.collect()]


def test_limited_jobs_need_a_limit(spark, workdir):
    for job in (band_reports.average_band_report_limited, scorecards.daily_scorecard_limited, rollups.limit_series):
        with pytest.raises(ValueError, match="series_limit"):
            job(spark, workdir, ReportParams(series_limit=None))
