"""Hand-worked cases for the boundaries that give plausible wrong numbers when a step moves.

All rows are made up for these tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from cohortlens.operators import allocations, cohorts, deposits, dynamic, returns
from cohortlens.sources.tables import SCHEMAS


def d(day, month=1, year=2024):
    return dt.date(year, month, day)


@pytest.fixture()
def fixed_cohort(spark):
    twr = spark.createDataFrame([
        ("P1", d(4), 0.1), ("P1", d(5), 0.21), ("P1", d(6), 0.331), ("P1", d(7), 0.4641), ("P1", d(8), 0.4641),
        ("P2", d(4), 0.0), ("P2", d(5), None), ("P2", d(6), 0.05), ("P2", d(7), 0.155), ("P2", d(8), -1.0),
        ("P2", d(9), 0.2), ("P3", d(5), 0.5)], "portfolio_id string, dt date, twr double")
    portfolio = spark.createDataFrame([("P1", "X1"), ("P2", "X2"), ("P3", "X3")],
                                      "portfolio_id string, external_id string")
    roster = spark.createDataFrame([("Core Plus 50", "X1"), ("Core Plus 50", "X2"), ("Core Plus 50", "X3"),
                                    ("Core Plus 50", None)], "cohort string, external_id string")
    return roster, portfolio, twr


def test_business_day_returns_fold_weekends_and_drop_after_bad_rows(fixed_cohort):
    _, _, twr = fixed_cohort
    got = {(r.portfolio_id, r.dt): r.business_day_return for r in returns.business_day_returns(twr).collect()}
    assert got[("P1", d(4))] == pytest.approx(0.1)
    assert got[("P1", d(5))] == pytest.approx(0.331)
    assert got[("P1", d(8))] == pytest.approx(0.0)
    assert got[("P2", d(4))] == pytest.approx(0.0)
    assert got[("P2", d(5))] == pytest.approx(0.1)
    assert ("P2", d(8)) not in got and ("P2", d(9)) not in got  # -1 removes its row and the next one
    assert got[("P3", d(5))] == pytest.approx(0.5)  # the first row compounds against 0


def test_period_return_covers_start_exclusive_to_end(fixed_cohort):
    _, _, twr = fixed_cohort
    got = {r.portfolio_id: r.period_return for r in returns.period_return(twr, d(4), d(7)).collect()}
    assert got["P1"] == pytest.approx(0.331)
    assert "P3" not in got
    with pytest.raises(ValueError):
        returns.period_return(twr, d(4), None)


def test_cohort_report_uses_eligible_roster_size(fixed_cohort):
    roster, portfolio, twr = fixed_cohort
    rep = cohorts.cohort_report(roster, portfolio, twr, cutoff=d(4), start=d(4), end=d(9))
    got = sorted((r.dt, r.risk_level, round(r.avg_return, 10), r.member_count, r.strategy) for r in rep.collect())
    assert got == [(d(4), 50, 0.05, 2, "Core Plus"), (d(5), 50, 0.2155, 2, "Core Plus"),
                   (d(8), 50, 0.0, 2, "Core Plus")]


def test_dynamic_cell_counts_null_returns_and_dedupes_ids(spark):
    membership = spark.createDataFrame([("Core", 10, d(3), "X1"), ("Core", 10, d(3), "X2"), ("Core", 10, d(3), "X3")],
                                       "strategy string, risk_level int, dt date, external_id string")
    portfolio = spark.createDataFrame([("P1", "X1"), ("P2", "X2"), ("P3", "X3")],
                                      "portfolio_id string, external_id string")
    daily = spark.createDataFrame([("P1", d(3), 0.01), ("P1", d(3), 0.01), ("P2", d(3), None), ("P3", d(3), 0.03)],
                                  "portfolio_id string, dt date, daily_return double")
    nav = spark.createDataFrame([("P1", d(3), Decimal("40000.00")), ("P2", d(3), Decimal("50000.00")),
                                 ("P3", d(3), Decimal("39999.99"))], "portfolio_id string, dt date, nav decimal(18,2)")
    out = dynamic.dynamic_cohort_returns(spark, membership, daily, nav, portfolio, start=d(3), end=d(4))
    cells = {(r.strategy, r.risk_level, r.dt): (r.avg_return, r.row_count) for r in out.collect()}
    assert len(cells) == 60
    assert cells[("Core", 10, d(3))][0] == pytest.approx(0.01) and cells[("Core", 10, d(3))][1] == 2
    assert cells[("Core", 10, d(4))] == (None, 0)


def _ledger(spark, rows):
    return spark.createDataFrame(
        [(i, p, b, dd, t, Decimal(str(a)) if a is not None else None, "Wealth", None, None)
         for i, (p, b, dd, t, a) in enumerate(rows)], SCHEMAS["txn"])


def test_weekly_topup_boundaries(spark):
    # T1..T6 as worked out by hand; every portfolio is Wealth, created on the 1st, current NAV 9,000.
    ledger = _ledger(spark, [
        ("T1", "B1", d(2), "Deposit", 10000), ("T1", "B1", d(8), "Deposit", 6000),
        ("T1", "B1", d(9), "Withdrawal", -1000), ("T1", "B1", d(9), "Fee", -50),
        ("T2", "B2", d(2), "Deposit", 3000), ("T2", "B2", d(14), "Deposit", 2001),
        ("T3", "B3", d(10), "Deposit", 100), ("T3", "B3", d(10), "Deposit", 100),
        ("T4", "B4", d(2), "Deposit", 100), ("T4", "B4", d(10), "Deposit", 100), ("T4", "B4", d(15), "Deposit", 100),
        ("T5", "B5", d(2), "Deposit", 100), ("T5", "B5", d(10), "Deposit", 100),
        ("T6", "B6a", d(2), "Deposit", 100), ("T6", "B6a", d(10), "Deposit", 100),
        ("T6", "B6b", d(2), "Deposit", 100), ("T6", "B6b", d(10), "Deposit", 100)])
    pf = spark.createDataFrame([(p, None, f"A{p}", "B", "Invested", "Core", 50, "Wealth", d(1), Decimal("9000.00"))
                                for p in ["T1", "T2", "T3", "T4", "T5", "T6"]], SCHEMAS["portfolio"])
    crm = spark.createDataFrame([(f"A{p}", None if p == "T2" else Decimal("10000.00"), dt.datetime(2024, 1, 1), None)
                                 for p in ["T1", "T2", "T3", "T4", "T5", "T6"]], SCHEMAS["crm_account"])
    nav = spark.createDataFrame([(p, d(day), Decimal("9000.00"), dt.datetime(2024, 1, day))
                                 for p in ["T1", "T2", "T3", "T4", "T6"] for day in (13, 20)], SCHEMAS["nav"])
    out = deposits.weekly_topup_check(ledger, pf, crm, nav, start=d(15), end=d(22), min_created=d(12, 12, 2023))
    got = sorted((r.report_date, r.portfolio_id, r.bank_number, float(r.net_deposit), r.check_flag)
                 for r in out.collect())
    assert got == [(d(15), "T1", "B1", 15000.0, 1), (d(15), "T2", "B2", 5001.0, 0),
                   (d(15), "T6", "B6a", 200.0, 1), (d(15), "T6", "B6b", 200.0, 1),
                   (d(22), "T4", "B4", 300.0, 1)]
    # The windowed multi-date run equals single-date runs for each Monday.
    for monday in (d(15), d(22)):
        single = deposits.topup_candidates(ledger, pf, crm, nav, monday, min_created=d(12, 12, 2023))
        assert sorted((r.portfolio_id, r.bank_number, float(r.net_deposit)) for r in single.collect()) == \
            sorted((p, b, n) for (rd, p, b, n, _f) in got if rd == monday)


def test_allocation_tree_flattens_every_depth(spark):
    payload = ('{"headers": ["v"], "resultLine": {"name": "r", "values": [{"rawValue": 3}], "subLines": ['
               '{"name": "a", "values": [{"rawValue": 2}], "subLines": [{"name": "b", "values": [{"rawValue": 2}]}]},'
               '{"name": "c", "values": []}]}}')
    records = spark.createDataFrame([("allocation_20240105_00000.json.gz", "P1", payload),
                                     ("allocation_20240105_00000.json.gz", "P2", '{"resultLine": {"name": "x"'),
                                     ("allocation_20240105_00000.json.gz", "P3", None)],
                                    "file_name string, portfolio_id string, payload string")
    snaps = allocations.snapshots(records)
    flat = sorted((r.depth, r.pos_path, r.name, r.value, r.name_path)
                  for r in allocations.flatten_allocation_tree(snaps).collect())
    assert flat == [(0, "0", "r", 3.0, "r"), (1, "0.0", "a", 2.0, "r / a"), (1, "0.1", "c", None, "r / c"),
                    (2, "0.0.0", "b", 2.0, "r / a / b")]
    top = sorted((r.position, r.line_name, r.value) for r in allocations.allocation_breakdown(snaps).collect())
    assert top == [(0, "a", 2.0), (1, "c", None)]
    at3 = allocations.allocation_line_at(snaps, 3).collect()[0]
    assert (at3.child_count, at3.line_name, at3.value) == (2, None, None)
    reasons = sorted(r.reason for r in allocations.snapshot_quarantine(allocations.parse_records(records)).collect())
    assert reasons == ["invalid JSON", "null payload"]
    check = {r.pos_path: r.ok for r in allocations.allocation_tree_consistency(snaps).collect()}
    assert check == {"0": False, "0.0": True}  # the root misses a child value


def test_nav_flow_check_flags_only_unexplained_moves(spark):
    from cohortlens.operators import quality
    nav = spark.createDataFrame([
        ("P1", d(2), Decimal("1000.00"), None), ("P1", d(3), Decimal("1110.00"), None),  # +1% and a 100 deposit
        ("P1", d(4), Decimal("1500.00"), None),                                          # unexplained jump
    ], SCHEMAS["nav"])
    twr = spark.createDataFrame([("P1", d(2), 0.0, None), ("P1", d(3), 0.01, None), ("P1", d(4), 0.01, None)],
                                SCHEMAS["twr"])
    txn = _ledger(spark, [("P1", "B", d(3), "deposit ", 100)])  # legacy spelling still counts as a deposit
    got = {r.dt: (round(r.expected_nav, 6), r.consistent)
           for r in quality.nav_flow_return_check(nav, twr, txn).collect()}
    assert got == {d(3): (1110.0, True), d(4): (1110.0, False)}
