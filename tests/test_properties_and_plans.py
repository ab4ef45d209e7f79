"""Properties of the return arithmetic, the IRR solver against brute force, and plan shape checks."""

import datetime as dt
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.operators import deposits, returns
from cohortlens.sources.tables import Tables


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-0.05, max_value=0.05), min_size=2, max_size=30))
def test_compounding_business_days_gives_the_period_return(spark, daily):
    start = dt.date(2024, 1, 1)
    level, rows = 1.0, []
    for i, r in enumerate(daily):
        level *= 1 + r
        rows.append(("P", start + dt.timedelta(days=i), level - 1))
    twr = spark.createDataFrame(rows, "portfolio_id string, dt date, twr double")
    bdr = returns.business_day_returns(twr).collect()
    assert all(r.dt.weekday() < 5 for r in bdr)  # no weekend date survives the fold
    total = math.prod(1 + r.business_day_return for r in bdr) - 1
    assert math.isclose(total, rows[-1][2], rel_tol=1e-9, abs_tol=1e-12)


def test_repartitioning_changes_nothing(spark, sf001):
    twr = Tables(spark, sf001).twr()
    a = sorted(tuple(r) for r in returns.business_day_returns(twr).collect())
    b = sorted(tuple(r) for r in returns.business_day_returns(twr.repartition(13, "dt")).collect())
    assert len(a) == len(b) and all(x[:2] == y[:2] and math.isclose(x[2], y[2], abs_tol=1e-12) for x, y in zip(a, b))


def test_irr_solver_against_a_dense_scan():
    v0, v1, years = 100_000.0, 130_000.0, 364 / 365
    amounts, ages = np.array([10_000.0, -5_000.0]), np.array([200 / 365, 50 / 365])
    roots = deposits.irr_roots(v0, v1, years, amounts, ages)
    grid = np.linspace(-0.5, 1.0, 300_001)
    f = v0 * (1 + grid) ** years + (amounts[None, :] * (1 + grid[:, None]) ** ages[None, :]).sum(axis=1) - v1
    brute = grid[np.argmin(np.abs(f))]
    assert len(roots) == 1 and abs(roots[0] - brute) < 1e-4


def test_money_weighted_return_of_a_flat_book_is_zero(spark):
    from decimal import Decimal
    from cohortlens.sources.tables import SCHEMAS
    nav = spark.createDataFrame([("P", dt.date(2023, 1, 1), Decimal("100.00"), None),
                                 ("P", dt.date(2023, 12, 31), Decimal("150.00"), None)], SCHEMAS["nav"])
    txn = spark.createDataFrame([(1, "P", "B", dt.date(2023, 6, 1), "Deposit", Decimal("50.00"), "Wealth", None, None),
                                 (1, "P", "B", dt.date(2023, 6, 1), "Deposit", Decimal("50.00"), "Wealth", None, None)],
                                SCHEMAS["txn"])
    row = deposits.money_weighted_return(txn, nav).collect()[0]
    assert abs(row.mwr) < 1e-9 and row.flows == 1  # a repeated delivery counts once


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_business_day_returns_plan_without_python_and_two_shuffles(spark, sf001):
    plan = _plan(returns.business_day_returns(Tables(spark, sf001).twr()))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # One shuffle after the partial de-duplicating aggregate, one for the window;
    # folding, compounding and grouping by (portfolio, date) reuse the second.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_first" in plan or "PartialMerge" in plan or "HashAggregate(keys=[portfolio_id" in plan


def test_period_return_pushes_its_dates_to_the_scan(spark, sf001):
    plan = _plan(returns.period_return(Tables(spark, sf001).twr(), "2023-01-02", "2023-06-30"))
    assert "PushedFilters: [In(dt" in plan or "PushedFilters: [IsNotNull(dt), In(dt" in plan


def test_weekly_check_never_joins_the_ledger_to_report_dates(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(deposits.weekly_topup_check(t.raw("txn"), t.portfolio(), t.crm_account(), t.nav()))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_money_weighted_return_against_brute_force(spark, sf001):
    from tests.support import duck
    got = {r.portfolio_id: (r.mwr, r.flows) for r in
           deposits.money_weighted_return(Tables(spark, sf001).raw("txn"), Tables(spark, sf001).nav()).collect()}
    navs = duck(sf001, """SELECT portfolio_id, max(CASE WHEN dt = DATE '2023-01-01' THEN nav END)::DOUBLE AS v0,
                                 max(CASE WHEN dt = DATE '2023-12-31' THEN nav END)::DOUBLE AS v1
                          FROM nav WHERE dt IN (DATE '2023-01-01', DATE '2023-12-31') GROUP BY 1
                          HAVING count(DISTINCT dt) = 2""")
    flows = duck(sf001, """SELECT DISTINCT txn_id, portfolio_id, txn_dt, amount::DOUBLE AS amount FROM txn
                           WHERE amount IS NOT NULL AND txn_dt > DATE '2023-01-01' AND txn_dt <= DATE '2023-12-31'
                             AND lower(trim(txn_type)) IN ('deposit', 'withdrawal')""")
    assert set(got) == set(navs["portfolio_id"])
    grid = np.linspace(-0.989, 9.99, 2_000_001)
    for _, row in navs.iterrows():
        f = flows[flows["portfolio_id"] == row["portfolio_id"]]
        ages = np.array([(dt.date(2023, 12, 31) - d_.date()).days / 365 for d_ in f["txn_dt"]])
        value = row["v0"] * (1 + grid) ** (364 / 365) - row["v1"]
        for a, age in zip(f["amount"], ages):
            value = value + a * (1 + grid) ** age
        crossings = np.nonzero(np.sign(value[:-1]) * np.sign(value[1:]) < 0)[0]
        mwr, n = got[row["portfolio_id"]]
        assert n == len(f)
        if len(crossings) == 0:
            assert mwr is None
        else:
            best = grid[crossings][np.argmin(np.abs(grid[crossings]))]
            assert mwr is not None and abs(mwr - best) < 1e-4
