"""A ledger read from text, and clients erased from all tables, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from cohortlens.plans.erasure import erase_clients
from cohortlens.plans.loads import ledger_file_import, typed_ledger
from cohortlens.sources.tables import SCHEMAS, read_table

HEADER = ",".join(f.name for f in SCHEMAS["txn"].fields)


@pytest.fixture()
def zone(spark):
    """A session far from UTC, so that a shifted day or moment shows."""
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ledger_text_is_read_as_written(spark, scratch, zone):
    texts = ['plain', '"a ""quoted"", text"', '"two\r\nlines\n"', ' spaces ', '""', '', '"ü \\ 漢"', "NULL"]
    days = ["2023-05-01", "2023-05-01 23:59:59", "2023-05-01T00:10:00+02:00"]
    lines = [f"{i},p,,{days[i % 3]},Deposit,12345678.90,Wealth,{t},2023-05-02 03:04:05.678901" for i, t in enumerate(texts)]
    wrong = ["0,p,,2023-02-30,Deposit,1,Wealth,x,2023-05-02 03:04:05", "77,p,,,Deposit,1,Wealth,x,2023-05-02 03:04:05",
             "78,p,,2023-05-01,Deposit,much,Wealth,x,2023-05-02 03:04:05", "?,p,,2023-05-01,Fee,1,Wealth,x,2023-05-02 03:04:05"]
    with open(f"{scratch}/ledger.csv", "w", newline="") as out:
        out.write("\n".join([HEADER, *wrong, *lines, *lines[:2]]) + "\n")
    got = ledger_file_import(spark, f"{scratch}/ledger.csv", f"{scratch}/ledger").selectExpr(
        "*", "unix_micros(loaded_ts) AS micros").orderBy("txn_id").collect()
    assert [r.booking_text for r in got] == ["plain", 'a "quoted", text', "two\r\nlines\n", " spaces ", "", None, "ü \\ 漢", "NULL"]
    moment = dt.datetime(2023, 5, 2, 3, 4, 5, 678901, dt.timezone.utc)
    assert {(r.txn_dt, r.amount, r.bank_number) for r in got} == {(dt.date(2023, 5, 1), Decimal("12345678.90"), None)}
    assert {r.micros for r in got} == {int(moment.timestamp()) * 1_000_000 + 678901}
    reasons = spark.read.parquet(f"{scratch}/ledger_quarantine").groupBy("reason").count().collect()
    assert {tuple(r) for r in reasons} == {("txn_dt: no real date", 2), ("amount: can't be read", 1), ("txn_id: no number", 1)}


def test_ledger_days_may_be_timestamps(spark, zone):
    rows = spark.sql("""SELECT 1L txn_id, 'p' portfolio_id, 'b' bank_number, timestamp'2023-05-01 23:30:00Z' txn_dt, 'Fee' txn_type,
                        1.5 amount, 'Wealth' product_line, '' booking_text, timestamp'2023-05-01 23:30:00Z' loaded_ts""")
    (row,) = typed_ledger(rows).collect()
    assert (row.txn_dt, row.reason) == (dt.date(2023, 5, 1), None)


def test_erasure_keeps_shared_ids_and_runs_twice(spark, odd, scratch):
    portfolio = read_table(spark, odd, "portfolio")
    closed = [r.account_id for r in portfolio.select("account_id").distinct().orderBy("account_id").limit(20).collect()]
    first = {r.table_name: r for r in erase_clients(spark, odd, f"{scratch}/first", closed).collect()}
    assert set(first) == set(SCHEMAS) and first["portfolio"].erased_rows > 0 and first["txn"].erased_rows > 0
    for name, row in first.items():
        before, after = read_table(spark, odd, name), read_table(spark, f"{scratch}/first", name)
        assert row.erased_rows + row.kept_rows == before.count() and after.exceptAll(before).isEmpty()
    again = erase_clients(spark, f"{scratch}/first", f"{scratch}/second", closed).collect()
    assert {r.table_name: (r.erased_rows, r.kept_rows) for r in again} == {n: (0, r.kept_rows) for n, r in first.items()}
