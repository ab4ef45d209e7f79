"""Every table-based report equals its reference SQL run in DuckDB over the same tables."""

import pytest

from cohortlens import reports as R
from cohortlens.operators import allocations as A
from cohortlens.operators import clients as CL
from cohortlens.operators import cohorts as C
from cohortlens.operators import deliveries as DL
from cohortlens.operators import deposits as D
from cohortlens.operators import dynamic as DY
from cohortlens.operators import lookups as L
from cohortlens.operators import money_trail as M
from cohortlens.operators import monitoring as MO
from cohortlens.operators import quality as Q
from cohortlens.operators import restatements as RS
from cohortlens.operators import returns as RT
from cohortlens.plans import erasure as ER
from cohortlens.plans import loads as LD
from tests.support import assert_same_rows, duck

CASES = [
    (R.business_day_returns, RT.BUSINESS_DAY_RETURNS_SQL),
    (R.twr_series, RT.TWR_SERIES_SQL),
    (R.nav_series, RT.NAV_SERIES_SQL),
    (R.period_return, R.PERIOD_RETURN_SQL),
    (R.portfolio_monthly_returns, RT.PORTFOLIO_MONTHLY_RETURNS_SQL),
    (R.rolling_volatility, RT.ROLLING_VOLATILITY_SQL),
    (R.max_drawdown, RT.MAX_DRAWDOWN_SQL),
    (R.portfolio_period_summary, RT.PORTFOLIO_PERIOD_SUMMARY_SQL),
    (R.return_outliers, RT.RETURN_OUTLIERS_SQL),
    (R.roster_unpack, C.ROSTER_UNPACK_SQL),
    (R.cohort_size, C.COHORT_SIZE_SQL),
    (R.cohort_eligibility, C.COHORT_ELIGIBILITY_SQL),
    (R.fixed_cohort_returns, C.FIXED_COHORT_RETURNS_SQL),
    (R.cohort_report_from_table, C.COHORT_REPORT_SQL),
    (R.cohort_return_dispersion, C.COHORT_RETURN_DISPERSION_SQL),
    (R.cohort_monthly_returns, C.COHORT_MONTHLY_RETURNS_SQL),
    (R.cohort_return_index, C.COHORT_RETURN_INDEX_SQL),
    (R.asset_weighted_cohort_returns, C.ASSET_WEIGHTED_COHORT_RETURNS_SQL),
    (R.cohort_relative_performance, C.COHORT_RELATIVE_PERFORMANCE_SQL),
    (R.approx_cohort_return_quantiles, C.APPROX_COHORT_RETURN_QUANTILES_SQL),
    (R.member_universe, DY.MEMBER_UNIVERSE_SQL),
    (R.cohort_membership_changes, DY.COHORT_MEMBERSHIP_CHANGES_SQL),
    (R.cohort_slices, DY.COHORT_SLICES_SQL),
    (R.dynamic_cohort_returns_from_table, DY.DYNAMIC_COHORT_RETURNS_SQL),
    (R.topup_candidates, R.TOPUP_CANDIDATES_SQL),
    (R.weekly_topup_check, D.WEEKLY_TOPUP_CHECK_SQL),
    (R.deposit_cohort_flags, D.DEPOSIT_COHORT_FLAGS_SQL),
    (R.transaction_extract, D.TRANSACTION_EXTRACT_SQL),
    (R.txn_ingest, D.TXN_INGEST_SQL),
    (R.monthly_net_flows, D.MONTHLY_NET_FLOWS_SQL),
    (R.net_flow_rollup, D.NET_FLOW_ROLLUP_SQL),
    (R.approx_weekly_depositors, D.APPROX_WEEKLY_DEPOSITORS_SQL),
    (R.fee_totals_quarterly, D.FEE_TOTALS_QUARTERLY_SQL),
    (R.declared_assets_breach, D.DECLARED_ASSETS_BREACH_SQL),
    (R.account_assets_vs_declared, D.ACCOUNT_ASSETS_VS_DECLARED_SQL),
    (R.net_invested_capital, D.NET_INVESTED_CAPITAL_SQL),
    (R.portfolio_info, L.PORTFOLIO_INFO_SQL),
    (R.external_to_internal_id, L.EXTERNAL_TO_INTERNAL_ID_SQL),
    (R.internal_to_external_id, L.INTERNAL_TO_EXTERNAL_ID_SQL),
    (R.nav_by_external_id, L.NAV_BY_EXTERNAL_ID_SQL),
    (R.nav_matrix, L.NAV_MATRIX_SQL),
    (R.nav_matrix_by_external_id, L.NAV_MATRIX_BY_EXTERNAL_ID_SQL),
    (R.nav_latest_asof, L.NAV_LATEST_ASOF_SQL),
    (R.eligible_returns, L.ELIGIBLE_RETURNS_SQL),
    (R.eligible_returns_sample, L.ELIGIBLE_RETURNS_SAMPLE_SQL),
    (R.twr_quality_report, Q.TWR_QUALITY_REPORT_SQL),
    (R.nav_gap_report, Q.NAV_GAP_REPORT_SQL),
    (R.twr_daily_consistency, Q.TWR_DAILY_CONSISTENCY_SQL),
    (R.portfolio_lifecycle, Q.PORTFOLIO_LIFECYCLE_SQL),
    (R.approx_nav_quantiles, Q.APPROX_NAV_QUANTILES_SQL),
    (R.snapshot_load_from_table, A.SNAPSHOT_LOAD_SQL),
    (R.allocation_breakdown, A.ALLOCATION_BREAKDOWN_SQL),
    (R.flatten_allocation_tree, A.FLATTEN_ALLOCATION_TREE_SQL),
    (R.allocation_line_at, A.ALLOCATION_LINE_AT_SQL),
    (R.payload_key_inventory, A.PAYLOAD_KEY_INVENTORY_SQL),
    (R.money_market_share, A.MONEY_MARKET_SHARE_SQL),
    (R.asset_class_weights, A.ASSET_CLASS_WEIGHTS_SQL),
    (R.allocation_drift, A.ALLOCATION_DRIFT_SQL),
    (R.allocation_tree_consistency, A.ALLOCATION_TREE_CONSISTENCY_SQL),
    (R.cohort_allocation_profile, A.COHORT_ALLOCATION_PROFILE_SQL),
    (R.twr_load, LD.TWR_LOAD_SQL),
    (R.portfolio_dim_refresh, LD.PORTFOLIO_DIM_REFRESH_SQL),
    (R.client_factsheet_returns, CL.CLIENT_FACTSHEET_RETURNS_SQL),
    (R.client_quarterly_statement, CL.CLIENT_QUARTERLY_STATEMENT_SQL),
    (R.cohort_report_by_nav_weight, C.COHORT_REPORT_BY_NAV_WEIGHT_SQL),
    (R.cohort_restatement_audit, RS.COHORT_RESTATEMENT_AUDIT_SQL),
    (R.feed_delivery_calendar, DL.FEED_DELIVERY_CALENDAR_SQL),
    (R.unmatched_member_ids, DL.UNMATCHED_MEMBER_IDS_SQL),
    (R.fund_exposure, A.FUND_EXPOSURE_SQL),
    (R.snapshot_file_summary, A.SNAPSHOT_FILE_SUMMARY_SQL),
    (R.rebalancing_trades, A.REBALANCING_TRADES_SQL),
    (R.deposit_dates_asof, R.DEPOSIT_DATES_SQL),
    (R.loss_threshold_notices, MO.LOSS_THRESHOLD_NOTICES_SQL),
    (R.model_portfolio_tracking, MO.MODEL_PORTFOLIO_TRACKING_SQL),
    (R.withdrawal_source_trace, M.WITHDRAWAL_SOURCE_TRACE_SQL),
    (R.client_erasure, ER.CLIENT_ERASURE_SQL),
    (R.connected_client_check, M.CONNECTED_CLIENT_CHECK_SQL),
]

IDS = [fn.__name__ for fn, _ in CASES]


@pytest.mark.parametrize("report,sql", CASES, ids=IDS)
def test_report_matches_reference_sf001(spark, sf001, report, sql):
    assert_same_rows(report(spark, sf001).toPandas(), duck(sf001, sql))


# The odd tables repeat rows and keys and hold nulls everywhere a column allows them.
ODD = ["business_day_returns", "cohort_report_from_table", "cohort_eligibility", "weekly_topup_check",
       "topup_candidates", "txn_ingest", "dynamic_cohort_returns_from_table", "cohort_slices",
       "flatten_allocation_tree", "snapshot_load_from_table", "twr_quality_report", "nav_matrix",
       "external_to_internal_id", "internal_to_external_id", "net_flow_rollup", "monthly_net_flows",
       "declared_assets_breach", "payload_key_inventory", "allocation_tree_consistency", "period_return",
       "max_drawdown", "eligible_returns", "member_universe", "twr_daily_consistency", "nav_gap_report",
       "client_factsheet_returns", "client_quarterly_statement", "cohort_report_by_nav_weight",
       "cohort_restatement_audit", "feed_delivery_calendar", "unmatched_member_ids", "fund_exposure",
       "snapshot_file_summary", "rebalancing_trades", "deposit_dates_asof", "loss_threshold_notices",
       "model_portfolio_tracking", "withdrawal_source_trace", "connected_client_check",
       "client_erasure"]


@pytest.mark.parametrize("report,sql", [c for c in CASES if c[0].__name__ in ODD],
                         ids=[n for n in IDS if n in ODD])
def test_report_matches_reference_odd(spark, odd, report, sql):
    assert_same_rows(report(spark, odd).toPandas(), duck(odd, sql))
