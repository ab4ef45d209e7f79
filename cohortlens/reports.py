"""Ready-made reports: one function of ``(spark, tables_dir)`` per report.

Each reads the tables below ``tables_dir`` (one Parquet dataset per table; a
``Folder`` of another format or a ``Catalog`` will do too, see ``sources.tables``), applies the report's default parameters and returns a
DataFrame.  Reports that also write tables or files put them in a fresh folder
below the session's shared checkpoint folder (``spark.checkpoint.dir``) and
return what they wrote, read back.

Reports that start from delivered files (member-list CSVs, the ragged roster,
snapshot JSON, streamed deliveries) live in ``plans`` and ``streaming`` and
take the folder of files as an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .functions.dates import as_date
from .operators import (allocations, clients, cohorts, deliveries, deposits, dynamic, lookups, money_trail, monitoring,
                        quality, restatements, returns)
from .plans import erasure, loads, reporting
from .session import work_path
from .sources.files import write_csv
from .sources.sql import sql_query
from .sources.tables import Source, Tables

# Default dates of reports whose dates are required arguments.
PERIOD_START, PERIOD_END = "2022-12-30", "2023-12-29"
TOPUP_REPORT_DATE = "2023-06-12"
DEPOSITS_KNOWN_ON = "2023-02-13"

# Reference SQL of the reports above, at their default dates.
DEPOSIT_DATES_SQL = deposits.DEPOSIT_DATES_QUERY.replace(":reference_date", f"DATE '{DEPOSITS_KNOWN_ON}'")
PERIOD_RETURN_SQL = returns.PERIOD_RETURN_SQL_TEMPLATE.format(start=PERIOD_START, end=PERIOD_END)
TOPUP_CANDIDATES_SQL = deposits.TOPUP_CANDIDATES_SQL_TEMPLATE.format(report_date=TOPUP_REPORT_DATE)


def _t(spark: SparkSession, tables_dir: Source) -> Tables:
    return Tables(spark, tables_dir)


# --- returns of single portfolios -------------------------------------------------------------

def business_day_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-day returns of every portfolio over its full history."""
    return returns.business_day_returns(_t(spark, tables_dir).twr())


def twr_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative return history of every portfolio in the portfolio table, newest first."""
    t = _t(spark, tables_dir)
    return returns.twr_series(t.twr(), t.raw("portfolio").select("portfolio_id"))


def nav_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NAV history of every portfolio in the portfolio table, newest first."""
    t = _t(spark, tables_dir)
    return returns.nav_series(t.nav(), t.raw("portfolio").select("portfolio_id"))


def period_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return from the last business day of 2022 to the last business day of 2023."""
    return returns.period_return(_t(spark, tables_dir).twr(), PERIOD_START, PERIOD_END)


def portfolio_monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.portfolio_monthly_returns(business_day_returns(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.rolling_volatility(business_day_returns(spark, tables_dir), 21)


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.max_drawdown(_t(spark, tables_dir).twr(), "2022-07-01", "2023-12-31")


def portfolio_period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.portfolio_period_summary(business_day_returns(spark, tables_dir), "2023-01-01", "2023-12-31")


def return_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.return_outliers(business_day_returns(spark, tables_dir), 5.0)


def client_factsheet_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factsheet returns of every portfolio as of 2023-11-30."""
    return clients.client_factsheet_returns(_t(spark, tables_dir).twr())


def client_quarterly_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return clients.client_quarterly_statement(t.portfolio(), t.nav(), t.raw("txn"))


# --- fixed cohorts -----------------------------------------------------------------------------

def roster_unpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.roster_unpack(_t(spark, tables_dir).roster())


def cohort_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_size(_t(spark, tables_dir).roster())


def cohort_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible roster members (cutoff 2022-07-01); also writes the ragged eligible roster."""
    t = _t(spark, tables_dir)
    return reporting.cohort_eligibility_run(spark, t.roster(), t.portfolio(), t.twr(),
                                            work_path(spark, "cohort_eligibility"))


def fixed_cohort_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cohorts.fixed_cohort_returns(t.roster(), t.portfolio(), t.twr())


def cohort_report_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship cohort report computed from the unpacked roster table (no files involved)."""
    t = _t(spark, tables_dir)
    return cohorts.cohort_report(t.roster(), t.portfolio(), t.twr())


def cohort_return_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cohorts.cohort_return_dispersion(t.roster(), t.portfolio(), t.twr())


def cohort_monthly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_monthly_returns(fixed_cohort_returns(spark, tables_dir))


def cohort_return_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_return_index(fixed_cohort_returns(spark, tables_dir))


def asset_weighted_cohort_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return cohorts.asset_weighted_cohort_returns(t.roster(), t.portfolio(), t.twr(), t.nav())


def cohort_report_by_nav_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort report with equal- and NAV-weighted means; written as a CSV with a header."""
    t = _t(spark, tables_dir)
    return reporting.cohort_report_by_nav_weight_run(spark, t.roster(), t.portfolio(), t.twr(), t.nav(),
                                                     work_path(spark, "cohort_report_by_nav_weight"))


def cohort_restatement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort returns as published each month beside those of today's data."""
    t = _t(spark, tables_dir)
    return restatements.cohort_restatement_audit(t.roster(), t.portfolio(), t.twr())


def cohort_relative_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_relative_performance(portfolio_monthly_returns(spark, tables_dir),
                                               _t(spark, tables_dir).portfolio())


def approx_cohort_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.approx_cohort_return_quantiles(portfolio_monthly_returns(spark, tables_dir),
                                                  _t(spark, tables_dir).portfolio())


# --- dynamic cohorts (membership from the member_list table) -------------------------------------

def _membership(t: Tables) -> DataFrame:
    return dynamic.membership_load(t.member_list())


def member_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dynamic.member_universe(_t(spark, tables_dir).member_list())


def cohort_membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dynamic.cohort_membership_changes(spark, _t(spark, tables_dir).member_list())


def cohort_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contributing rows of every dynamic cohort-day, written partitioned by cell and read back."""
    t = _t(spark, tables_dir)
    slices = dynamic.cohort_slices(_membership(t), t.daily_return(), t.nav(), t.portfolio())
    path = work_path(spark, "cohort_slices")
    reporting.write_cohort_slices(slices, path)
    return spark.read.parquet(path).select("strategy", "risk_level", "dt", "portfolio_id", "external_id",
                                           "daily_return", "nav")


def dynamic_cohort_returns_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dynamic-cohort means with membership taken from the member_list table."""
    t = _t(spark, tables_dir)
    return dynamic.dynamic_cohort_returns(spark, _membership(t), t.daily_return(), t.nav(), t.portfolio())


# --- ledger ---------------------------------------------------------------------------------------

def topup_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return deposits.topup_candidates(t.raw("txn"), t.portfolio(), t.crm_account(), t.nav(), TOPUP_REPORT_DATE)


def weekly_topup_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly check for every Monday 2022-10-10 .. 2023-12-25, written as one partition per report date."""
    t = _t(spark, tables_dir)
    checks = deposits.weekly_topup_check(t.raw("txn"), t.portfolio(), t.crm_account(), t.nav())
    out = reporting.write_weekly_reports(checks, work_path(spark, "weekly_topup_check"),
                                         deposits.DEFAULT_FIRST_MONDAY, deposits.DEFAULT_LAST_MONDAY)
    return out.select(*checks.columns)


def deposit_cohort_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    checks = deposits.weekly_topup_check(t.raw("txn"), t.portfolio(), t.crm_account(), t.nav())
    return deposits.deposit_cohort_flags(checks, t.portfolio())


def transaction_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wealth transactions with external ids; also written as a CSV with a header."""
    t = _t(spark, tables_dir)
    extract = deposits.transaction_extract(t.raw("txn"), t.portfolio())
    path = work_path(spark, "transaction_extract")
    extract.write.parquet(os.path.join(path, "table"))
    result = spark.read.parquet(os.path.join(path, "table"))
    write_csv(result, os.path.join(path, "csv"), single_file=False)
    return result


def txn_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ledger (canonical types, each txn_id once) written with its quarantine."""
    return loads.txn_ingest_job(spark, _t(spark, tables_dir).raw("txn"), work_path(spark, "txn_ingest"))


def monthly_net_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deposits.monthly_net_flows(_t(spark, tables_dir).raw("txn"))


def net_flow_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return deposits.net_flow_rollup(t.raw("txn"), t.portfolio())


def approx_weekly_depositors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deposits.approx_weekly_depositors(_t(spark, tables_dir).raw("txn"))


def fee_totals_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deposits.fee_totals_quarterly(_t(spark, tables_dir).raw("txn"))


def declared_assets_breach(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return deposits.declared_assets_breach(t.raw("txn"), t.portfolio(), t.crm_account(), "2023-12-31")


def account_assets_vs_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return deposits.account_assets_vs_declared(t.nav(), t.portfolio(), t.crm_account(), "2023-12-29")


def net_invested_capital(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return deposits.net_invested_capital(t.raw("txn"), t.nav())


def money_weighted_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return deposits.money_weighted_return(t.raw("txn"), t.nav(), "2023-01-01", "2023-12-31")


def deposit_dates_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and latest deposit per portfolio and bank number as known on a date, by query text with a named value."""
    return sql_query(spark, tables_dir, deposits.DEPOSIT_DATES_QUERY, reference_date=as_date(DEPOSITS_KNOWN_ON))


# --- lookups --------------------------------------------------------------------------------------

def portfolio_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return lookups.portfolio_info(t.raw("portfolio"), t.raw("portfolio").select("portfolio_id"))


def external_to_internal_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return lookups.external_to_internal_id(lookups.labels_of_kind(t.id_label(), "external_id"), t.portfolio())


def internal_to_external_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return lookups.internal_to_external_id(lookups.labels_of_kind(t.id_label(), "portfolio_id"), t.portfolio())


def nav_by_external_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.nav_by_label(external_to_internal_id(spark, tables_dir), _t(spark, tables_dir).nav())


def _label_list(df: DataFrame) -> list[str]:
    """The analyst's label list (a short lookup list) for laying out matrix columns."""
    return sorted(r["label"] for r in df.select("label").distinct().collect())


def nav_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    labels = lookups.labels_of_kind(t.id_label(), "portfolio_id").withColumnRenamed("id_value", "portfolio_id")
    return lookups.nav_matrix(labels, t.nav(), _label_list(labels))


def nav_matrix_by_external_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    translated = external_to_internal_id(spark, tables_dir)
    return lookups.nav_matrix(translated, _t(spark, tables_dir).nav(), _label_list(translated))


def nav_latest_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.nav_latest_asof(_t(spark, tables_dir).nav(), "2023-12-31")


def eligible_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return lookups.eligible_returns(t.twr(), t.nav(), t.portfolio())


def eligible_returns_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.first_rows(eligible_returns(spark, tables_dir), 1000)


# --- data quality ---------------------------------------------------------------------------------

def twr_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.twr_quality_report(_t(spark, tables_dir).raw("twr"))


def nav_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.nav_gap_report(_t(spark, tables_dir).nav())


def twr_daily_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.twr_daily_consistency(t.twr(), t.daily_return())


def nav_flow_return_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.nav_flow_return_check(t.nav(), t.twr(), t.raw("txn"))


def feed_delivery_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("twr", "nav", "txn", "member_list", "allocation_snapshot")
    return deliveries.feed_delivery_calendar(*map(_t(spark, tables_dir).raw, names))


def unmatched_member_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return deliveries.unmatched_member_ids(t.roster(), t.member_list(), t.id_label(), t.raw("portfolio"))


def portfolio_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.portfolio_lifecycle(t.portfolio(), t.twr(), t.nav(), t.raw("txn"))


def approx_nav_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.approx_nav_quantiles(t.nav(), t.portfolio())


# --- allocation snapshots (records from the allocation_snapshot table) ----------------------------

def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations.snapshots(_t(spark, tables_dir).allocation_snapshot())


def snapshot_load_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations.snapshot_summary(_snapshots(spark, tables_dir))


def allocation_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations.allocation_breakdown(_snapshots(spark, tables_dir))


def flatten_allocation_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations.flatten_allocation_tree(_snapshots(spark, tables_dir))


def allocation_line_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations.allocation_line_at(_snapshots(spark, tables_dir), 3)


def payload_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations.payload_key_inventory(allocations.parse_records(_t(spark, tables_dir).allocation_snapshot()))


def money_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations.money_market_share(_snapshots(spark, tables_dir))


def asset_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations.asset_class_weights(_snapshots(spark, tables_dir))


def allocation_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations.allocation_drift(_snapshots(spark, tables_dir))


def allocation_tree_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations.allocation_tree_consistency(_snapshots(spark, tables_dir))


def cohort_allocation_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations.cohort_allocation_profile(_snapshots(spark, tables_dir), _t(spark, tables_dir).portfolio())


def fund_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations.fund_exposure(_snapshots(spark, tables_dir))


def snapshot_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered snapshot file with its records and how many of them can't be read."""
    return allocations.snapshot_file_summary(_t(spark, tables_dir).allocation_snapshot())


def rebalancing_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return allocations.rebalancing_trades(_snapshots(spark, tables_dir), t.portfolio(), t.id_label())


# --- notices and money trails ---------------------------------------------------------------------

def loss_threshold_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.loss_threshold_notices(_t(spark, tables_dir).twr())


def model_portfolio_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return monitoring.model_portfolio_tracking(t.twr(), t.portfolio(), t.id_label())


def withdrawal_source_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return money_trail.withdrawal_source_trace(_t(spark, tables_dir).raw("txn"))


def connected_client_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return money_trail.connected_client_check(t.portfolio(), t.raw("txn"), t.crm_account())


# --- loads ----------------------------------------------------------------------------------------

def twr_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean return table written by month; loading twice gives the same table."""
    return loads.twr_load(spark, _t(spark, tables_dir).raw("twr"), work_path(spark, "twr_load"))


def client_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tables written without former clients, with counts of what went."""
    return erasure.erase_clients(spark, tables_dir, work_path(spark, "client_erasure"))


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered feeds as tables of the database ``warehouse``, with control totals."""
    return loads.publish_tables(spark, tables_dir, "warehouse")


def portfolio_dim_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the portfolio delivery into an empty dimension table."""
    return loads.portfolio_dim_refresh(spark, _t(spark, tables_dir).raw("portfolio"),
                                       work_path(spark, "portfolio_dim"))
