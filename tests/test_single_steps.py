"""Large cohorts numbered over several tasks, damaged files, missing columns, and data that arrives late."""

import datetime as dt
import gzip
import json
import os

import pytest

from cohortlens.operators.clients import client_quarterly_statement
from cohortlens.operators.restatements import cohort_restatement_audit
from cohortlens.plans.loads import twr_load
from cohortlens.plans.reporting import snapshot_load_run
from cohortlens.sources.files import pack_roster, unpack_roster


def test_roster_places_have_no_gaps_across_ranges(spark):
    # made-up ids; enough for several ranges
    ids = spark.range(5000).selectExpr("if(id % 3 = 0, 'Core 10', 'Active 20') cohort", "format_string('%06d', id) external_id")
    wide = pack_roster(ids, ["Active 20", "Core 10", "Core 90"])
    assert wide.columns == ["index", "Active 20", "Core 10", "Core 90"]
    rows = wide.orderBy("index").collect()
    assert [r["index"] for r in rows] == list(range(3333))
    assert [r["Core 10"] for r in rows[:1667]] == [f"{i:06d}" for i in range(0, 5000, 3)]
    assert sorted(map(tuple, unpack_roster(wide, "index").collect())) == sorted(map(tuple, ids.collect()))


def test_damaged_snapshot_file_is_quarantined_and_others_load(spark, scratch):
    # both files are made up; the second is cut off on purpose
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    record = {"portfolio_id": "p1", "payload": json.dumps({"resultLine": {"name": "all", "values": [{"rawValue": 5.0}]}})}
    with gzip.open(os.path.join(folder, "allocation_20240112_1.json.gz"), "wt") as f:
        json.dump([record], f)
    with gzip.open(os.path.join(folder, "allocation_20240112_2.json.gz"), "wt") as f:
        f.write('[{"portfolio_id": "p2", "payl')
    out = os.path.join(scratch, "out")
    assert [r.portfolio_id for r in snapshot_load_run(spark, folder, out).collect()] == ["p1"]
    assert {r.file_name for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()} == {"allocation_20240112_2.json.gz"}


def test_return_feed_without_its_value_column_is_refused(spark, scratch):
    feed = spark.createDataFrame([("p", dt.date(2023, 1, 2), dt.datetime(2023, 1, 3))], "portfolio_id string, dt date, loaded_ts timestamp")
    with pytest.raises(ValueError, match="twr"):
        twr_load(spark, feed, os.path.join(scratch, "twr"))


def test_late_row_restates_its_own_month_only(spark):
    roster = spark.createDataFrame([("Core 10", "x")], "cohort string, external_id string")
    portfolio = spark.createDataFrame([("p", "x")], "portfolio_id string, external_id string")

    def feed(late):
        rows = [("p", dt.date(2022, 7, 1), 0.0, dt.datetime(2022, 7, 2)), ("p", dt.date(2022, 7, 28), 0.1, late),
                ("p", dt.date(2022, 7, 29), 0.2, dt.datetime(2022, 7, 30)), ("p", dt.date(2022, 8, 1), 0.3, dt.datetime(2022, 8, 2))]
        audit = cohort_restatement_audit(roster, portfolio, spark.createDataFrame(
            rows, "portfolio_id string, dt date, twr double, loaded_ts timestamp"))
        return {r.dt: (r.published_members, r.current_members, r.restated) for r in audit.collect()}

    in_time, late = feed(dt.datetime(2022, 8, 11, 23)), feed(dt.datetime(2022, 8, 12))
    assert not any(r[2] for r in in_time.values()) and len(in_time) == 4
    assert late == {dt.date(2022, 7, 1): (1, 1, False), dt.date(2022, 7, 28): (0, 1, True),
                    dt.date(2022, 7, 29): (1, 1, True), dt.date(2022, 8, 1): (1, 1, False)}


def test_statement_passes_flows_of_a_quarter_without_nav_to_the_next(spark):
    portfolio = spark.createDataFrame([("p", "a"), ("p", "a")], "portfolio_id string, account_id string")
    nav = spark.createDataFrame([("p", "2023-03-30", "100"), ("p", "2023-09-29", "180"), ("p", "2023-09-30", None)],
                                "portfolio_id string, dt string, nav string")
    txn = spark.createDataFrame(
        [(1, "p", "2023-03-30", " deposit", "90"), (2, "p", "2023-03-31", "Deposit", "50"), (2, "p", "2023-03-31", "Deposit", "50"),
         (3, "p", "2023-05-02", "WITHDRAWAL", "-5"), (4, "p", "2023-09-30", "Deposit", "7"), (5, "p", "2023-06-01", "Fee", "-1")],
        "txn_id long, portfolio_id string, txn_dt string, txn_type string, amount string")
    got = client_quarterly_statement(
        portfolio, nav.selectExpr("portfolio_id", "date(dt) dt", "cast(nav AS decimal(18,2)) nav"),
        txn.selectExpr("txn_id", "portfolio_id", "date(txn_dt) txn_dt", "txn_type", "cast(amount AS decimal(18,2)) amount"))
    rows = {str(r.quarter_start): tuple(map(float, r[2:])) for r in got.collect()}
    assert rows == {"2023-01-01": (1, 0, 90, 0, 0, 100, 10), "2023-07-01": (1, 100, 50, -5, -1, 180, 35)}
