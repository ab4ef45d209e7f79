"""Withdrawals traced flow by flow, connected accounts and loss notices, on small rows made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from cohortlens.operators.money_trail import connected_client_check, withdrawal_source_trace
from cohortlens.operators.monitoring import loss_threshold_notices, model_portfolio_tracking

TXN = "txn_id long, portfolio_id string, bank_number string, txn_dt date, txn_type string, amount decimal(18,2)"
PORTFOLIO = "portfolio_id string, account_id string, bank_number string, external_id string, strategy string, risk_level int"
DAY = dt.date(2023, 1, 2)


def first_in_first_out(rows):
    """Go through the flows one by one, as a clerk would."""
    found = set()
    for portfolio in {r[1] for r in rows}:
        flows = sorted((r for r in set(rows) if r[1] == portfolio), key=lambda r: (r[3], r[4] != "Deposit", r[0]))
        open_deposits = []
        for txn_id, _, _, day, kind, amount in flows:
            if kind == "Deposit":
                open_deposits.append([txn_id, day, amount])
                continue
            due = -amount
            while due and open_deposits:
                first = open_deposits[0]
                part = min(due, first[2])
                found.add((txn_id, first[0], part, (day - first[1]).days))
                due, first[2] = due - part, first[2] - part
                if not first[2]:
                    open_deposits.pop(0)
            if due:
                found.add((txn_id, None, due, None))
    return found


def test_withdrawals_are_traced_like_flow_by_flow(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        kind = rng.choice(["Deposit", "Withdrawal"])
        amount = Decimal(rng.randint(1, 12)) * (1 if kind == "Deposit" else -1)
        rows.append((i, f"p{rng.randint(0, 5)}", None, DAY + dt.timedelta(days=rng.randint(0, 25)), kind, amount))
    ignored = [(900, "p0", None, DAY, "Deposit", Decimal(-5)), (901, "p0", None, DAY, "Withdrawal", Decimal(5)),
               (902, "p0", None, DAY, "Deposit", None), (903, "p0", None, DAY, "Fee", Decimal(-5)),
               (904, "p0", None, DAY, None, Decimal(5))]
    got = withdrawal_source_trace(spark.createDataFrame(rows + rows[:50] + ignored, TXN)).collect()
    assert len(got) == len({(r.withdrawal_id, r.deposit_id) for r in got})
    assert {(r.withdrawal_id, r.deposit_id, r.amount, r.days_held) for r in got} == first_in_first_out(rows)
    assert withdrawal_source_trace(spark.createDataFrame([], TXN)).collect() == []


def test_accounts_are_connected_through_others(spark):
    portfolio = spark.createDataFrame([
        ("p1", "a3", "11", None, None, None), ("p2", "a2", "11", "x", None, None), ("p3", "a1", "12", "x", None, None),
        ("p4", "a4", "13", " ", None, None), ("p5", "a5", "14", " ", None, None), ("p6", "a5", "15", None, None, None),
        ("p7", "a6", "X", None, None, None), ("p8", "a7", "x", None, None, None)], PORTFOLIO)
    txn = spark.createDataFrame([
        (1, "p1", "11", DAY, "deposit ", Decimal(6000)), (1, "p1", "11", DAY, "deposit ", Decimal(6000)),
        (2, "p3", None, DAY, "WITHDRAWAL", Decimal(-999)), (3, "p4", "15", DAY, "Fee", Decimal(-1)),
        (4, "p7", "", DAY, "Deposit", Decimal("5000.01")), (5, "p8", "", DAY, "Deposit", None),
        (6, "gone", "12", DAY, "Deposit", Decimal(9))], TXN)
    crm = spark.createDataFrame([("a1", None), ("a2", Decimal(1))], "account_id string, declared_assets decimal(18,2)")
    got = {tuple(r) for r in connected_client_check(portfolio, txn, crm).collect()}
    assert got == {("a1", 3, 3, Decimal(5001), Decimal(1), 1), ("a4", 2, 3, Decimal(0), Decimal(0), 1),
                   ("a6", 1, 1, Decimal("5000.01"), Decimal(0), 0), ("a7", 1, 1, Decimal(0), Decimal(0), 1)}


def test_loss_notices(spark):
    days = [("2022-12-30", 1.0), ("2023-01-03", 0.7), ("2023-01-04", 0.9), ("2023-01-05", 0.39), ("2023-01-06", -1.0),
            ("2023-02-01", float("nan")), ("2023-03-01", 0.2), ("2023-04-03", 0.0), ("2023-04-04", None)]
    rows = [("p", dt.date.fromisoformat(d), v) for d, v in days] + [("new", DAY, 0.5)]
    got = loss_threshold_notices(spark.createDataFrame(rows + rows[:3], "portfolio_id string, dt date, twr double"))
    assert {(str(r.quarter_start), r.level_percent, str(r.notice_dt), round(r.loss, 6)) for r in got.collect()} == {
        ("2023-01-01", 10, "2023-01-03", 0.15), ("2023-01-01", 20, "2023-01-05", 0.305),
        ("2023-01-01", 30, "2023-01-05", 0.305), ("2023-01-01", 40, "2023-03-01", 0.4),
        ("2023-04-01", 10, "2023-04-03", 0.166667)}


def test_tracking_uses_common_dates(spark):
    portfolio = spark.createDataFrame([("m", "a", None, None, "Core", 50), ("p", "a", None, None, "Core", 50),
                                       ("q", "a", None, None, "Core", 50), ("other", "a", None, None, None, None)], PORTFOLIO)
    labels = spark.createDataFrame([("Model Core 50", "portfolio_id", "m")], "label string, id_kind string, id_value string")
    series = {"m": {2: 0.0, 3: 0.1, 4: 0.21, 6: 0.3}, "p": {2: 0.0, 4: 0.1, 5: 9.0, 6: 0.2, 8: 0.32}, "q": {2: 0.0}}
    rows = [(p, dt.date(2023, 1, d), v) for p, values in series.items() for d, v in values.items()]
    got = model_portfolio_tracking(spark.createDataFrame(rows, "portfolio_id string, dt date, twr double"), portfolio, labels)
    (row,) = got.collect()  # the Sunday's 0.32 counts on Friday
    assert (row.portfolio_id, row.model_id, row.days) == ("p", "m", 3)
    assert abs(row.portfolio_return - 0.32) < 1e-12 and abs(row.model_return - 0.3) < 1e-12
    steps = [1.1 - 1.21, 1.32 / 1.1 - 1.3 / 1.21]
    assert abs(row.tracking_error - abs(steps[0] - steps[1]) / 2 ** 0.5 * 252 ** 0.5) < 1e-9
