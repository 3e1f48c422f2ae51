"""Stored daily facts: only outdated tenant-days are rebuilt, and the result equals a full load."""

import glob
import os
from dataclasses import replace
from datetime import date

import pytest

from rightsflow.operators import estimated_reports as E
from rightsflow.plans import daily_facts as D
from rightsflow.plans.daily import load_daily_estimates_job
from rightsflow.sources import partitions
from rightsflow.sources.partitions import period_folders
from rightsflow.sources.tables import Tables
from tests.cases import check
from tests.oracle import rows_of_spark


def rows(df):
    return sorted(rows_of_spark(df), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report(spark, folder):
    check(spark, D.refresh_daily_facts_job, D.REFRESH_DAILY_FACTS_SQL, folder)


def test_refresh_rebuilds_outdated_days_only(spark, small_dir, scratch):
    sources = D.DailySources.of(Tables(spark, small_dir))
    before = replace(sources, revenue=sources.revenue.where("received_at < '2024-04-01'"))
    D.refresh_daily_facts(before, scratch)
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/facts/*/*/*.parquet")}
    old, stored = files(), rows(D.read_daily_facts(spark, scratch))
    refreshed = D.refresh_daily_facts(sources, scratch)
    folders = period_folders(refreshed.schema, D.TENANT_DAY)
    found = refreshed.select(*D.TENANT_DAY, "action", *[c.alias(name) for name, c in folders.items()]).collect()
    actions = {(r.cms_id, r.day): r.action for r in found}
    new = files()
    assert {"new", "replaced", "kept"} == set(actions.values())
    outdated = {tuple(r[name] for name in folders) for r in found if r.action != "kept"}
    period = lambda f: tuple(p.split("=")[1] for p in f.split("/")[-3:-1])
    assert {period(f) for f in old.keys() - new.keys()} <= outdated
    untouched = [f for f in old if period(f) not in outdated]
    assert untouched and all(new[f] == old[f] for f in untouched)
    kept = lambda facts: [r for r in facts if actions.get((r[0][1], date.fromisoformat(r[1][1]))) == "kept"]
    assert kept(stored) and kept(rows(D.read_daily_facts(spark, scratch))) == kept(stored)
    assert rows(D.read_daily_facts(spark, scratch)) == rows(load_daily_estimates_job(spark, small_dir))
    assert set(r.action for r in D.refresh_daily_facts(sources, scratch).collect()) == {"kept"} and files() == new


def test_refresh_writes_facts_once(spark, small_dir, scratch, monkeypatch):
    sources = D.DailySources.of(Tables(spark, small_dir))
    D.refresh_daily_facts(replace(sources, revenue=sources.revenue.where("received_at < '2024-04-01'")), scratch)
    monkeypatch.setattr(partitions, "stage", lambda df, name: pytest.fail("facts go to their table without a copy"))
    D.refresh_daily_facts(sources, scratch)
    assert rows(D.read_daily_facts(spark, scratch)) == rows(load_daily_estimates_job(spark, small_dir))


def test_reports_read_the_month_from_the_store(spark, small_dir, monkeypatch):
    first = rows(E.top_assets_estimated_job(spark, small_dir))
    monkeypatch.setattr(D.DailySources, "load", lambda self: pytest.fail("a second report loads nothing"))
    assert rows(E.top_assets_estimated_job(spark, small_dir)) == first
    whole = load_daily_estimates_job(spark, small_dir)
    assert rows(E.revenue_daily_estimated_job(spark, small_dir)) == rows(E.revenue_daily(whole))
    plan = D.month_facts(spark, small_dir, 202403)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day_period" in plan
    assert D.read_daily_facts(spark, "/nowhere/at/all", 202403).count() == 0
