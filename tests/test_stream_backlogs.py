"""Streams that find many files waiting, and what a batch reads of the tables kept so far; all rows are made up."""

import datetime
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import deposits, dynamic
from cohortlens.operators.returns import business_day_returns
from cohortlens.plans.storage import list_names
from cohortlens.sources.tables import SCHEMAS
from cohortlens.streaming import ledger, returns, snapshots
from cohortlens.streaming.cohorts import EVENT_SCHEMA, DynamicCohortStream
from cohortlens.streaming.common import CATCH_UP_BATCHES
from tests.support import assert_same_rows

D = datetime.date
FILES = CATCH_UP_BATCHES + 1


def _batches(checkpoint):
    return sum(name.isdigit() for name in os.listdir(os.path.join(checkpoint, "commits")))


def test_waiting_snapshot_files_are_loaded_several_at_a_time(spark, scratch):
    drop, checkpoint = os.path.join(scratch, "drop"), os.path.join(scratch, "checkpoint")
    os.makedirs(drop)
    tree = json.dumps({"resultLine": {"name": "Total", "values": [{"rawValue": 5.0}]}})
    for i in range(FILES):
        with gzip.open(os.path.join(drop, f"allocation_20240105_{i:05}.json.gz"), "wt") as fh:
            json.dump([{"portfolio_id": f"P{i}", "payload": tree}], fh)
    loaded = snapshots.snapshot_stream_load(spark, drop, os.path.join(scratch, "out"), checkpoint)
    assert sorted(r.portfolio_id for r in loaded.collect()) == [f"P{i}" for i in range(FILES)]
    assert 1 < _batches(checkpoint) <= CATCH_UP_BATCHES


@pytest.fixture
def ledger_drop(spark, scratch):
    """A delivery file for each of some weeks, with a deposit each; the last file also repeats the first row."""
    rows = [(i, "p", "b", D(2022, 10, 20) + datetime.timedelta(days=7 * i), "Deposit", "Wealth") for i in range(FILES)]
    drop = os.path.join(scratch, "drop")
    txn = spark.createDataFrame(rows, "txn_id long, portfolio_id string, bank_number string, txn_dt date, "
                                      "txn_type string, product_line string")
    txn = txn.withColumns({"amount": F.lit(100).cast("decimal(18,2)"), "booking_text": F.lit("made up"),
                           "loaded_ts": F.col("txn_dt").cast("timestamp")}).select(SCHEMAS["txn"].names)
    for i in range(FILES):
        txn.where(F.col("txn_id").isin(i, 0 if i == FILES - 1 else i)).coalesce(1).write.mode("append").parquet(drop)
    return drop, txn


def test_waiting_ledger_files_are_ingested_several_at_a_time(spark, scratch, ledger_drop):
    drop, txn = ledger_drop
    checkpoint = os.path.join(scratch, "checkpoint")
    got = ledger.txn_stream_ingest(spark, drop, os.path.join(scratch, "ledger"), checkpoint)
    assert_same_rows(got.toPandas(), deposits.txn_ingest(txn)[0].toPandas())
    assert 1 < _batches(checkpoint) <= CATCH_UP_BATCHES


def test_a_ledger_batch_is_read_and_sorted_out_once(spark, scratch, ledger_drop):
    _, txn = ledger_drop
    read, store = spark.sparkContext.accumulator(0), os.path.join(scratch, "ledger")

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    unusable = F.when(F.col("txn_id") != 3, F.col("amount")).alias("amount")
    batch = txn.select(*(unusable if c == "amount" else c for c in txn.columns)).mapInArrow(counted, SCHEMAS["txn"])
    ledger.ingest_ledger_batch(spark, batch, store)
    assert read.value == FILES
    ledger.ingest_ledger_batch(spark, batch, store)  # a delivery that comes again
    assert read.value == 2 * FILES
    assert sorted(r.txn_id for r in spark.read.parquet(store).collect()) == [i for i in range(FILES) if i != 3]
    assert [(r.txn_id, r.reason) for r in spark.read.parquet(f"{store}_quarantine").collect()] == [(3, "null amount")]


def test_waiting_ledger_files_are_checked_several_at_a_time(spark, scratch, ledger_drop):
    drop, txn = ledger_drop
    portfolio = spark.createDataFrame([("p", "a", D(2022, 10, 10), "Wealth", 9000)],
                                      "portfolio_id string, account_id string, created_dt date, product_line string, "
                                      "current_nav int")
    account = spark.sql("SELECT 'a' AS account_id, CAST(5 AS DECIMAL(18,2)) AS declared_assets")
    nav = spark.sql("SELECT 'p' AS portfolio_id, explode(sequence(DATE'2022-10-01', DATE'2023-02-01')) AS dt, "
                    "CAST(9000 AS DECIMAL(18,2)) AS nav")
    checkpoint = os.path.join(scratch, "checkpoint")
    got = ledger.topup_check_stream(spark, drop, portfolio, account, nav, os.path.join(scratch, "out"), checkpoint)
    want = deposits.weekly_topup_check(txn, portfolio, account, nav).toPandas()
    assert len(want) == FILES - 1
    assert_same_rows(got.toPandas(), want)
    assert 1 < _batches(checkpoint) <= CATCH_UP_BATCHES


def test_a_batch_of_returns_needs_one_earlier_row_a_portfolio(spark, scratch, monkeypatch):
    twr = spark.sql("SELECT p AS portfolio_id, dt, dayofyear(dt) / 1000D AS twr FROM "
                    "(SELECT explode(sequence(DATE'2023-01-02', DATE'2023-03-10')) AS dt), VALUES ('p'), ('q') AS t(p)")
    late = (F.col("dt") == D(2023, 3, 4)) | (F.col("dt") > D(2023, 3, 8))  # a Saturday that comes with the last days
    job, read = returns.BusinessDayReturnStream(spark, scratch), []
    monkeypatch.setattr(returns, "business_day_returns", lambda rows: read.append(rows.count()) or business_day_returns(rows))
    job.process(twr.where(~late), 0)
    job.process(twr.where(late & (F.col("portfolio_id") == "p")), 1)
    assert read[1] == 9  # 2 March, and all from Friday 3 March on
    job.process(twr.where(late), 2)
    assert_same_rows(job.result().toPandas(), business_day_returns(twr).toPandas())


def test_cohort_cells_of_a_month_are_kept_together(spark, scratch):
    listed = [("members", f"members_Core_10_2023-01-{day}.csv", "x", None, None, None) for day in ("03", "04")]
    paid = [("returns", None, None, "p", D(2023, 1, day), day / 100) for day in (3, 4)]
    portfolio = spark.createDataFrame([("p", "x")], "portfolio_id string, external_id string")
    nav = spark.sql("SELECT 'p' AS portfolio_id, explode(sequence(DATE'2023-01-01', DATE'2023-02-28')) AS dt, "
                    "CAST(50000 AS DECIMAL(18,2)) AS nav")
    job = DynamicCohortStream(spark, nav, portfolio, scratch, start="2023-01-01", end="2023-02-28")
    job.seed()
    job.process(spark.createDataFrame([listed[0], *paid], EVENT_SCHEMA), 0)
    job.process(spark.createDataFrame(listed[1:], EVENT_SCHEMA), 1)  # a list that comes late
    members = spark.createDataFrame([(row[1], "x") for row in listed], "file_name string, external_id string")
    daily = spark.createDataFrame([row[3:] for row in paid], "portfolio_id string, dt date, daily_return double")
    want = dynamic.dynamic_cohort_returns(spark, dynamic.membership_load(members), daily, nav, portfolio,
                                          "2023-01-01", "2023-02-28")
    assert want.where("row_count = 1").count() == 2
    assert_same_rows(job.result().toPandas(), want.toPandas())
    folders = [name for name in list_names(spark, job.output) if "=" in name]
    assert folders == ["month=2023-01-01", "month=2023-02-01"]
