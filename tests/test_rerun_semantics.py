"""Reruns of the writing jobs: same input gives the same table; partial reruns touch only their part."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cohortlens.operators import deposits
from cohortlens.plans import loads, releases, reporting
from cohortlens.sources.tables import SCHEMAS, Tables


def test_weekly_reports_rerun_replaces_only_covered_dates(spark, sf001, scratch):
    t = Tables(spark, sf001)
    target = os.path.join(scratch, "weekly")
    full = deposits.weekly_topup_check(t.raw("txn"), t.portfolio(), t.crm_account(), t.nav())
    before = sorted(tuple(r) for r in reporting.write_weekly_reports(full, target).collect())
    some = deposits.weekly_topup_check(t.raw("txn"), t.portfolio(), t.crm_account(), t.nav(),
                                       start="2023-01-02", end="2023-03-27")
    after = sorted(tuple(r) for r in reporting.write_weekly_reports(some, target).collect())
    assert before == after and before


def test_a_run_that_dies_leaves_the_published_reports_alone(spark, scratch, monkeypatch):
    """Made-up reports: the second run stops between its rows and its release, the third goes through."""
    rows = spark.createDataFrame([(dt.date(2023, 1, 2), 1), (dt.date(2023, 1, 9), 1), (None, 1)], "report_date date, run int")
    target = os.path.join(scratch, "weekly")
    reporting.write_weekly_reports(rows, target)
    rerun = rows.where("report_date = '2023-01-09'").withColumn("run", F.lit(2))

    def shown():
        return sorted((str(r.report_date), r.run) for r in reporting.read_weekly_reports(spark, target, rows.schema).collect())

    with monkeypatch.context() as m:
        m.setattr(releases, "latest_release", lambda *_: scratch + "/nowhere")
        with pytest.raises(AnalysisException):
            reporting.write_weekly_reports(rerun, target)
    assert shown() == [("2023-01-02", 1), ("2023-01-09", 1), ("None", 1)]
    reporting.write_weekly_reports(rerun, target)
    assert shown() == [("2023-01-02", 1), ("2023-01-09", 2), ("None", 1)]


def test_only_new_and_changed_member_lists_are_read(spark, scratch, monkeypatch):
    """Made-up lists; the second run must give the table that reading all files would give."""
    folder, out = os.path.join(scratch, "lists"), os.path.join(scratch, "out")
    os.makedirs(folder)

    def deliver(name, *ids):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(["0", *ids]) + "\n")

    def members():
        return sorted((r.strategy, r.risk_level, r.dt.day, r.external_id)
                      for r in reporting.membership_run(spark, folder, out).collect())

    read, asked = reporting.read_member_list_files, []
    monkeypatch.setattr(reporting, "read_member_list_files", lambda s, files: asked.append(files) or read(s, files))
    deliver("members_Core Plus_50_2024-01-02.csv", "a", "b")
    deliver("members_Core_50_2024-01-02.csv", "c")
    deliver("members_Core_50_2024-01-03.csv", "c")
    deliver("members_bad.csv", "x")
    assert members() == [("Core", 50, 2, "c"), ("Core", 50, 3, "c"), ("Core Plus", 50, 2, "a"), ("Core Plus", 50, 2, "b")]
    assert len(members()) == 4 and asked == [folder]
    deliver("members_Core Plus_50_2024-01-02.csv", "b", "dd")
    deliver("members_Core_50_2024-01-03.csv")
    deliver("members_Active_10_2024-01-04.csv", "e")
    assert members() == [("Active", 10, 4, "e"), ("Core", 50, 2, "c"), ("Core Plus", 50, 2, "b"), ("Core Plus", 50, 2, "dd")]
    assert len(asked) == 2 and len(asked[1]) == 3
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def test_twr_load_twice_gives_the_same_table(spark, sf001, scratch):
    raw = Tables(spark, sf001).raw("twr")
    target = os.path.join(scratch, "twr")
    first = sorted(tuple(r) for r in loads.twr_load(spark, raw, target).collect())
    second = sorted(tuple(r) for r in loads.twr_load(spark, raw, target).collect())
    assert first == second and len(first) == raw.dropDuplicates(["portfolio_id", "dt"]).count()


def test_portfolio_refresh_overwrites_delivered_keys_only(spark, scratch):
    schema = SCHEMAS["portfolio"]

    def row(pid, state):
        return (pid, None, "A", "B", state, "Core", 10, "Wealth", dt.date(2023, 1, 1), Decimal("1.00"))
    target = os.path.join(scratch, "dim")
    loads.portfolio_dim_refresh(spark, spark.createDataFrame([row("P1", "Invested"), row("P2", "Invested")], schema),
                                target)
    delivery = spark.createDataFrame([row("P2", "Closed"), row("P2", "Closed"), row("P3", "Onboarding")], schema)
    once = sorted((r.portfolio_id, r.state) for r in loads.portfolio_dim_refresh(spark, delivery, target).collect())
    twice = sorted((r.portfolio_id, r.state) for r in loads.portfolio_dim_refresh(spark, delivery, target).collect())
    assert once == twice == [("P1", "Invested"), ("P2", "Closed"), ("P3", "Onboarding")]


def test_ledger_ingest_rerun_adds_nothing(spark, sf001, scratch):
    raw = Tables(spark, sf001).raw("txn")
    target = os.path.join(scratch, "ledger")
    n1 = loads.txn_ingest_job(spark, raw, target).count()
    n2 = loads.txn_ingest_job(spark, raw, target).count()
    assert n1 == n2 == deposits.txn_ingest(raw)[0].count()
    assert spark.read.parquet(f"{target}_quarantine").count() == deposits.txn_ingest(raw)[1].count()
