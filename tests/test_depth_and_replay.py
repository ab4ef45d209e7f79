"""Deep trees, batches stopped half-way, null bank numbers, null NAVs and emptied reports; all rows are made up."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import allocations, deposits
from cohortlens.plans.reporting import write_weekly_reports
from cohortlens.sources.tables import Tables
from cohortlens.streaming import ledger, returns

D = datetime.date


def test_deep_trees_keep_every_node(spark):
    line = {"name": "n17", "values": [{"rawValue": 1}], "subLines": []}
    for i in reversed(range(17)):
        line = {"name": f"n{i}", "values": [{"rawValue": 1}], "subLines": [line]}
    rows = spark.createDataFrame([("allocation_20230101_00001.json.gz", "p", json.dumps({"resultLine": line}))],
                                 "file_name string, portfolio_id string, payload string")
    snaps = allocations.snapshots(rows)
    assert allocations.flatten_allocation_tree(snaps).count() == 18
    assert allocations.allocation_tree_consistency(snaps).where("ok").count() == 17
    keys = allocations.payload_key_inventory(allocations.parse_records(rows)).where("scope = 'line'").collect()
    assert sorted((r.key_name, r.records) for r in keys) == [("name", 1), ("subLines", 1), ("values", 1)]


def test_trees_are_flattened_in_one_pass(spark, odd):
    """No level is stored, and no job runs before the rows are asked for."""
    snaps = allocations.snapshots(Tables(spark, odd).allocation_snapshot())
    spark.sparkContext.setJobGroup("flatten", "flatten")
    try:
        plan = allocations.flatten_allocation_tree(snaps)._jdf.queryExecution().toString()
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("flatten")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert "Generate explode" in plan and "Scan ExistingRDD" not in plan


@pytest.mark.parametrize("stopped_at", [1, 2])
def test_returns_of_a_replayed_batch(spark, scratch, monkeypatch, stopped_at):
    batch = spark.createDataFrame([("p", D(2023, 1, 2), 0.1), ("p", D(2023, 1, 3), 0.2)],
                                  "portfolio_id string, dt date, twr double")
    job = returns.BusinessDayReturnStream(spark, scratch)
    with monkeypatch.context() as m:
        m.setattr(returns, "replace_rows", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
        for _ in range(stopped_at):
            with pytest.raises(OSError):
                job.process(batch, 0)
    job.process(batch, 0)
    job.process(batch, 1)
    assert job.result().count() == 2


def test_topup_stream_replays_and_keeps_null_bank_numbers(spark, scratch, monkeypatch):
    txn = spark.createDataFrame(
        [(1, "p", None, D(2022, 10, 20), "Deposit", 100), (2, "p", None, D(2023, 6, 8), "Deposit", 90000)],
        "txn_id long, portfolio_id string, bank_number string, txn_dt date, txn_type string, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)"))
    portfolio = spark.createDataFrame([("p", "a", D(2022, 10, 18), "Wealth", 95000)],
                                      "portfolio_id string, account_id string, created_dt date, product_line string, "
                                      "current_nav int")
    account = spark.createDataFrame([("a", 5)], "account_id string, declared_assets int").withColumn(
        "declared_assets", F.col("declared_assets").cast("decimal(18,2)"))
    nav = spark.createDataFrame([("p", D(2023, 6, 10), 95000)], "portfolio_id string, dt date, nav int").withColumn(
        "nav", F.col("nav").cast("decimal(18,2)"))
    job = ledger.TopupCheckStream(spark, portfolio, account, nav, scratch)
    with monkeypatch.context() as m:
        m.setattr(ledger, "replace_rows", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            job.process(txn, 0)
    job.process(txn, 0)
    batch = deposits.weekly_topup_check(txn.withColumn("product_line", F.lit("Wealth")), portfolio, account, nav)
    assert batch.count() > 0
    assert sorted(map(str, job.result().select(sorted(batch.columns)).collect())) == sorted(
        map(str, batch.select(sorted(batch.columns)).collect()))


def test_a_null_latest_nav_is_still_the_latest(spark):
    txn = spark.createDataFrame([(1, "p", D(2023, 1, 5), "Deposit", 10)],
                                "txn_id long, portfolio_id string, txn_dt date, txn_type string, amount int")
    nav = spark.createDataFrame([("p", D(2023, 1, 2), 7), ("p", D(2023, 1, 4), None)],
                                "portfolio_id string, dt date, nav int")
    assert [r.last_nav for r in deposits.net_invested_capital(txn, nav).collect()] == [None]


def test_reports_of_covered_dates_are_emptied(spark, scratch):
    rows = spark.createDataFrame([(D(2023, 1, 2), "p"), (D(2023, 1, 9), "q"), (D(2023, 1, 16), "r")],
                                 "report_date date, portfolio_id string")
    target = f"{scratch}/reports"
    assert write_weekly_reports(rows.limit(0), target, "2023-01-01", "2023-01-31").count() == 0
    write_weekly_reports(rows, target)
    left = write_weekly_reports(rows.where("portfolio_id = 'p'"), target, "2023-01-01", "2023-01-10")
    assert sorted(r.portfolio_id for r in left.collect()) == ["p", "r"]
