"""Streaming ledger ingest and the streaming weekly top-up check.

Ingest: each micro-batch is cleaned like ``operators.deposits.txn_ingest``;
transactions already in the ledger table are removed with an anti-join on
txn_id restricted to the months the batch touches (copies of a transaction
share its date, so its month), and the rest is appended.  A replayed batch
therefore appends nothing twice, however late a row arrives.

Top-up check: the state is the table of deposits and withdrawals seen so far,
each with its batch.  A batch adds only transactions that no other one brought,
and recomputes the report rows of the (portfolio, bank number) groups it touched,
for every Monday from its earliest transaction date on; other groups' rows are not
rewritten.  A batch stopped at any point is replayed with the same result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.dates import as_date, date_lit, month_start
from ..operators import deposits
from ..plans.storage import (append_partitions, join_null_safe, materialise, path_exists, read_or_empty, record_batch,
                             replace_rows)
from ..sources.tables import SCHEMAS
from .common import file_stream, run_until_caught_up

TXN_COLUMNS = deposits.TXN_COLUMNS


def _new_transactions(spark: SparkSession, rows: DataFrame, store: str, low, high) -> DataFrame:
    """Rows of ``rows`` (one per txn_id, months from ``low`` to ``high``) whose txn_id is not yet in ``store``."""
    if not path_exists(spark, store):
        return rows
    seen = spark.read.parquet(store).where(F.col("month").between(F.lit(low), F.lit(high))).select("txn_id")
    return rows.join(seen, "txn_id", "left_anti")


def ingest_ledger_batch(spark: SparkSession, batch: DataFrame, ledger: str) -> None:
    """Append the valid, not yet ingested transactions of one delivery; quarantine the invalid ones."""
    rows = deposits.checked_txn(batch).withColumn("month", month_start(F.col("txn_dt"))).persist()
    try:
        span = rows.agg(F.min("month"), F.max("month")).first()
        clean, quarantined = rows.where("reason IS NULL").drop("reason"), rows.where("reason IS NOT NULL")
        for part, store in ((clean, ledger), (quarantined, f"{ledger}_quarantine")):
            append_partitions(_new_transactions(spark, part, store, *span), store, ["month"])
    finally:
        rows.unpersist()


def txn_stream_ingest(spark: SparkSession, source_dir: str, ledger: str, checkpoint: str) -> DataFrame:
    """Ingest every ledger delivery file of ``source_dir`` into ``ledger``; returns the ledger table."""
    stream = file_stream(spark, source_dir, SCHEMAS["txn"])
    run_until_caught_up(stream, lambda df, _id: ingest_ledger_batch(spark, df, ledger), checkpoint)
    return read_or_empty(spark, ledger, StructType([SCHEMAS["txn"][c] for c in TXN_COLUMNS]))


class TopupCheckStream:
    """Keeps the weekly top-up report (partitioned by report_date) current as transactions arrive."""

    def __init__(self, spark: SparkSession, portfolio: DataFrame, crm_account: DataFrame, nav: DataFrame,
                 work_dir: str, start=deposits.DEFAULT_FIRST_MONDAY, end=deposits.DEFAULT_LAST_MONDAY,
                 tolerance=deposits.DEFAULT_TOLERANCE, min_created=deposits.DEFAULT_MIN_CREATED,
                 min_nav=deposits.DEFAULT_MIN_NAV):
        self.spark, self.portfolio, self.crm_account, self.nav = spark, portfolio, crm_account, nav
        self.start, self.end, self.tolerance = start, end, tolerance
        self.min_created, self.min_nav = min_created, min_nav
        self.seen = os.path.join(work_dir, "seen_txn")
        self.report = os.path.join(work_dir, "report")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        flows = (batch.where(F.col("txn_type").isin("Deposit", "Withdrawal")
                             & (F.col("txn_dt") <= date_lit(self.end)))
                      .dropDuplicates(["txn_id"])
                      .select("txn_id", "portfolio_id", "bank_number", "txn_dt", "txn_type", "amount",
                              month_start(F.col("txn_dt")).alias("month")))
        fresh = record_batch(flows, self.seen, ["txn_id"], "month", batch_id)
        if fresh.isEmpty():
            return
        groups = materialise(fresh.groupBy("portfolio_id", "bank_number").agg(F.min("txn_dt").alias("_from")))
        # Recompute the touched groups from all their flows, which a replayed batch finds unchanged.
        flows = spark.read.parquet(self.seen).select("portfolio_id", "bank_number", "txn_dt",
                                                     (F.col("txn_type") == "Deposit").alias("is_dep"), "amount")
        history = join_null_safe(deposits.ledger_weeks(flows), groups, ["portfolio_id", "bank_number"], "left_semi")
        first_touched = groups.agg(F.min("_from")).first()[0]
        start = max(as_date(self.start), first_touched)
        cands = deposits.candidates_from_weeks(history, start, self.end)
        navs = deposits.saturday_navs(self.nav, start, self.end)
        checks = deposits.deposit_check(
            deposits.qualify_candidates(cands, self.portfolio, self.crm_account, navs, self.min_created,
                                        self.min_nav), self.tolerance)
        checks = join_null_safe(checks, groups, ["portfolio_id", "bank_number"], "inner").where(
            F.col("report_date") >= F.col("_from")).drop("_from")
        checks = materialise(checks)
        replace_rows(spark, checks, self.report, scope=groups, scope_keys=["portfolio_id", "bank_number"],
                     partition_cols=["report_date"], scope_from=("report_date", "_from"), cluster=True,
                     span=F.col("report_date") >= F.lit(first_touched))

    def result(self) -> DataFrame:
        if not path_exists(self.spark, self.report):
            return self.spark.createDataFrame([], deposits.deposit_check(
                self.spark.createDataFrame([], "report_date date, portfolio_id string, bank_number string, "
                                           "account_id string, created_dt date, net_deposit decimal(18,2), "
                                           "declared_assets decimal(18,2), nav decimal(18,2), "
                                           "latest_deposit_dt date")).schema)
        return self.spark.read.parquet(self.report).select(
            "report_date", "portfolio_id", "bank_number", "account_id", "created_dt", "net_deposit",
            "declared_assets", "nav", "latest_deposit_dt", "check_flag")


def topup_check_stream(spark: SparkSession, source_dir: str, portfolio: DataFrame, crm_account: DataFrame,
                       nav: DataFrame, work_dir: str, checkpoint: str, **params) -> DataFrame:
    """Run the streaming weekly check over every ledger delivery in ``source_dir``; returns the report."""
    job = TopupCheckStream(spark, portfolio, crm_account, nav, work_dir, **params)
    run_until_caught_up(file_stream(spark, source_dir, SCHEMAS["txn"]), job.process, checkpoint)
    return job.result()
