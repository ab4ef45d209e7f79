"""Tables from catalogs and other formats, and rules stated by hand; all rows are made up for the tests."""

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cohortlens import reports
from cohortlens.functions.dates import calendar_day
from cohortlens.functions.predicates import amounts_as_double
from cohortlens.operators import deposits, dynamic
from cohortlens.plans.loads import publish_tables
from cohortlens.sources.sql import sql_query
from cohortlens.sources.tables import Catalog, Folder, Tables
from tests.support import assert_same_rows

D = dt.date
TXN = "txn_id long, portfolio_id string, txn_dt date, txn_type string, amount decimal(18,2), product_line string"


def test_reports_read_folders_and_published_tables_alike(spark, odd, scratch):
    database = f"w{uuid.uuid4().hex}"
    totals = {r.table_name: r for r in publish_tables(spark, odd, database).collect()}
    again = {r.table_name: r for r in publish_tables(spark, odd, database).collect()}
    assert totals == again and len(totals) == 10
    raw = spark.read.parquet(f"{odd}/txn.parquet")
    assert (totals["txn"].row_total, totals["txn"].repeated_rows) == (raw.count(), raw.count() - raw.distinct().count())
    for report in (reports.monthly_net_flows, reports.business_day_returns, reports.flatten_allocation_tree):
        want, got = (report(spark, source) for source in (odd, Catalog(database)))
        assert want.schema == got.schema
        assert_same_rows(got.toPandas(), want.toPandas())
    assert sql_query(spark, Catalog(database), "SELECT * FROM txn").count() == raw.count()


def test_csv_tables_with_days_as_text(spark, odd, scratch):
    txn = Tables(spark, odd).raw("txn").drop("booking_text").withColumn("booking_text", F.lit("x"))
    txn.withColumn("txn_dt", F.concat(F.col("txn_dt").cast("string"), F.lit("T10:00:00Z"))).write.option("header", True).csv(
        f"{scratch}/txn.csv")
    got = reports.monthly_net_flows(spark, Folder(scratch, "csv", {"header": "true"}))
    assert_same_rows(got.toPandas(), reports.monthly_net_flows(spark, odd).toPandas())


def test_days_from_text_timestamps_and_dates(spark):
    row = spark.range(1).select(F.lit("2024-02-29 23:59").alias("text"), F.lit("2024-02-30").alias("none"),
                                F.lit(dt.datetime(2024, 2, 29, 5)).alias("moment"), F.lit(D(2024, 2, 29)).alias("day"))
    got = row.select(*(calendar_day(F.col(c)).alias(c) for c in row.columns)).first()
    assert got == (D(2024, 2, 29), None, D(2024, 2, 29), D(2024, 2, 29))


def test_queries_need_only_the_tables_they_name_and_leave_no_views(spark, scratch):
    spark.createDataFrame([(7, "p")], "txn_id long, portfolio_id string").write.parquet(f"{scratch}/txn.parquet")
    before = {t.name for t in spark.catalog.listTables()}
    assert sql_query(spark, scratch, "SELECT txn_id, 'portfolio' AS x FROM txn WHERE portfolio_id = :p", p="p").first() == (7, "portfolio")
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        sql_query(spark, scratch, "SELECT * FROM nav")
    assert {t.name for t in spark.catalog.listTables()} == before


def test_null_amounts_still_count_as_flows(spark):
    txn = spark.createDataFrame([(1, "p", D(2023, 1, 5), "Deposit", None, "Wealth"), (2, "q", D(2023, 2, 5), "deposit ", None, "Wealth"),
                                 (3, "q", D(2023, 1, 5), "WITHDRAWAL", None, "Wealth"), (5, "r", D(2023, 1, 9), "Fee", None, "Wealth")], TXN)
    big = txn.limit(0).unionByName(spark.createDataFrame([(4, "q", D(2023, 1, 6), "Deposit", None, "Wealth")], TXN).withColumn(
        "amount", F.lit(9000).cast("decimal(18,2)")))
    txn = txn.unionByName(big)
    got = sorted(tuple(map(str, r)) for r in deposits.monthly_net_flows(txn).collect())
    assert got == [("Wealth", "2023-01-01", "9000.00", "0.00", "9000.00", "2"), ("Wealth", "2023-02-01", "0.00", "0.00", "0.00", "1")]
    portfolio = spark.createDataFrame([("p", "a"), ("q", "a"), ("r", "a")], "portfolio_id string, account_id string")
    account = spark.createDataFrame([("a", None)], "account_id string, declared_assets decimal(18,2)")
    found = deposits.declared_assets_breach(txn, portfolio, account).first()
    assert (str(found.net_deposit), str(found.excess), found.portfolios) == ("9000.00", "9000.00", 2)


def test_return_closest_to_zero():
    assert min(deposits.irr_roots(0, 0, 1, [], []), key=abs) == 0
    # 100 (g - 1.1)^2 touches zero at 10 % only
    touching = deposits.irr_roots(100, -121, 2, [-220], [1])
    assert min(touching, key=abs) == pytest.approx(0.1, abs=1e-5)
    assert min(deposits.irr_roots(100, 110, 1, [], []), key=abs) == pytest.approx(0.1)
    assert deposits.irr_roots(100, -1, 1, [], []) == []


def test_lists_without_ids_still_bound_the_days(spark):
    rows = [("members_Core_10_2023-01-01.csv", None), ("members_Core_10_2023-01-03.csv", "a"), ("members_Core_10_2023-01-05.csv", "")]
    got = dynamic.cohort_membership_changes(spark, spark.createDataFrame(rows, "file_name string, external_id string"))
    own = sorted((r.dt.day, r.members, r.joined, r.departed) for r in got.where("strategy = 'Core' AND risk_level = 10").collect())
    assert own == [(2, 0, 0, 0), (3, 1, 1, 0), (4, 0, 0, 1), (5, 0, 0, 0)]


def test_extract_file_keeps_exact_amounts_and_column_order(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(reports, "work_path", lambda *_: f"{scratch}/extract")
    table = reports.transaction_extract(spark, odd)
    lines = open(glob.glob(f"{scratch}/extract/csv/*.csv")[0]).readline().strip()
    assert lines == ",".join(table.columns)
    amounts = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch}/extract/csv")
    assert amounts.where("amount LIKE '%E%'").count() == 0
    assert table.select(*amounts_as_double("amount")).dtypes == [("amount", "double")]
