"""Day-at-a-time tables: reruns replace a day, a resumed run equals one full run."""

from __future__ import annotations

import datetime as dt

from builders import method, request, write_folder
from latscope.plans import tables
from latscope.params import DEFAULT
from latscope.sources.tables import Tables
from rowcompare import diff_rows


def test_daily_scorecard_table_rerun_and_resume(spark, sf0001, workdir):
    days = tables.days_between(dt.date(2024, 9, 9), dt.date(2024, 9, 12))
    path = f"{workdir}/card"
    # a first run that "stopped" after two days
    tables.daily_scorecard_table(spark, sf0001, path, days=days[:2])
    # rerun one finished day out of order, then resume the rest
    tables.daily_scorecard_table(spark, sf0001, path, days=[days[1]], rerun=True)
    final = tables.daily_scorecard_table(spark, sf0001, path, days=days)
    one_shot = tables.scorecard_days(Tables(spark, sf0001), days, DEFAULT)
    assert diff_rows(final.collect(), one_shot.select(*final.columns).collect()) == []
    assert final.count() > 0


def test_minute_points_table_equals_rollup_on_its_dates(spark, sf0001, workdir):
    from latscope.plans import rollups
    from pyspark.sql import functions as F
    days = [dt.date(2024, 9, 3), dt.date(2024, 9, 4)]
    path = f"{workdir}/minutes"
    tables.minute_points_table(spark, sf0001, path, days=days[1:])
    tables.minute_points_table(spark, sf0001, path, days=days[1:], rerun=True)
    got = tables.minute_points_table(spark, sf0001, path, days=days)
    expected = rollups.minute_rollup(spark, sf0001).where(F.to_date("bucket_ts").isin(*days))
    assert diff_rows(got.collect(), expected.select(*got.columns).collect()) == []


def test_rerun_replaces_days_that_lost_all_rows(spark, workdir):
    first = write_folder(spark, f"{workdir}/first", [request(1, "2024-09-03 05:00:00", "EP-1", 5000.0),
                                                     request(2, "2024-09-04 05:00:00", "EP-1", 5000.0)],
                         [method("EP-1", "/a")])
    emptied = write_folder(spark, f"{workdir}/emptied", [], [method("EP-1", "/a")])
    days = [dt.date(2024, 9, 3), dt.date(2024, 9, 4)]
    for name, job in (("card", tables.daily_scorecard_table), ("minutes", tables.minute_points_table)):
        path = f"{workdir}/{name}"
        assert job(spark, first, path, days=days, days_per_job=2).count() == 2
        assert job(spark, emptied, path, days=days[:1], rerun=True).count() == 1
        assert job(spark, emptied, path, days=days[1:], rerun=True).count() == 0
        assert job(spark, emptied, f"{path}-new", days=days[:1]).count() == 0


def test_each_day_shuffles_its_requests_once(spark, sf0001):
    days = tables.minute_points_days(Tables(spark, sf0001), [dt.date(2024, 9, 3)])
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
