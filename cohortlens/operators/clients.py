"""Client documents: returns for the factsheet and the quarterly account statement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, quarter_start
from ..functions.labels import is_txn_type

FLOW_TYPES = {"deposits": "Deposit", "withdrawals": "Withdrawal", "fees": "Fee"}


def _period_starts(day: dt.date) -> dict[str, dt.date]:
    """The day each period up to ``day`` is measured from."""
    one_day = dt.timedelta(days=1)
    leap_day = (day.month, day.day) == (2, 29)
    return {
        "month_to_date": day.replace(day=1) - one_day,
        "quarter_to_date": day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1) - one_day,
        "year_to_date": day.replace(month=1, day=1) - one_day,
        "one_year": day.replace(year=day.year - 1, day=28 if leap_day else day.day),
    }


def client_factsheet_returns(twr: DataFrame, as_of="2023-11-30", lookback_days: int = 7) -> DataFrame:
    """Month-, quarter- and year-to-date, one-year and since-inception return per portfolio.

    A portfolio's value on a date is its latest usable one (above -1, not NULL or
    NaN) on that date or in the ``lookback_days`` before. Portfolios without a value
    at ``as_of`` are left out; a period without a value at its start is NULL. Only
    the few weeks looked at are read, in one aggregate.
    """
    as_of = as_date(as_of)
    days = {"since_inception": as_of} | _period_starts(as_of)
    near = {name: F.col("dt").between(F.lit(day - dt.timedelta(days=lookback_days)), F.lit(day))
            for name, day in days.items()}
    looked_at = F.lit(False)
    for condition in near.values():
        looked_at |= condition
    usable = twr.where(looked_at & (F.col("twr") > -1) & ~F.isnan("twr"))
    values = usable.groupBy("portfolio_id").agg(
        *[F.max_by("twr", F.when(condition, F.col("dt"))).alias(name) for name, condition in near.items()])
    now = F.col("since_inception")
    return values.where(now.isNotNull()).select(
        "portfolio_id", *[((1 + now) / (1 + F.col(name)) - 1).alias(name) for name in days if name != "since_inception"],
        "since_inception")


def client_quarterly_statement(portfolio: DataFrame, nav: DataFrame, txn: DataFrame) -> DataFrame:
    """Opening and closing NAV, flows and investment result per account and calendar quarter.

    A portfolio closes a quarter with the last NAV in it and opens with its previous
    closing, 0 at first. Each flow belongs to the first closing on or after its date,
    so none counts twice and a quarter without a NAV passes its flows on. Flows are
    summed by portfolio and day before the per-portfolio windows, which therefore see
    no more rows than there are days.
    """
    closings = nav.where(F.col("nav").isNotNull()).groupBy("portfolio_id", quarter_start(F.col("dt")).alias("quarter_start")) \
        .agg(F.max("dt").alias("day"), F.max_by("nav", "dt").alias("closing_nav"))
    flows = txn.where(F.col("amount").isNotNull()).dropDuplicates(["txn_id"]).groupBy(
        "portfolio_id", F.col("txn_dt").alias("day")).agg(
        *[F.sum(F.when(is_txn_type(F.col("txn_type"), kind), F.col("amount"))).alias(name)
          for name, kind in FLOW_TYPES.items()])
    in_time = Window.partitionBy("portfolio_id").orderBy("day", F.col("closing_nav").isNotNull())
    dated = closings.unionByName(flows, allowMissingColumns=True).withColumn(
        "quarter_start", F.first("quarter_start", ignorenulls=True).over(
            in_time.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    quarters = dated.where(F.col("quarter_start").isNotNull()).groupBy("portfolio_id", "quarter_start").agg(
        F.max("closing_nav").alias("closing_nav"), *[F.sum(name).alias(name) for name in FLOW_TYPES])
    opening = F.lag("closing_nav").over(Window.partitionBy("portfolio_id").orderBy("quarter_start"))
    owned = quarters.withColumn("opening_nav", opening).join(
        portfolio.select("portfolio_id", "account_id").distinct(), "portfolio_id")
    sums = owned.groupBy("account_id", "quarter_start").agg(
        F.count("*").alias("portfolios"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("decimal(28,2)").alias(name)
          for name in ("opening_nav", *FLOW_TYPES, "closing_nav")])
    result = F.col("closing_nav") - F.col("opening_nav") - F.col("deposits") - F.col("withdrawals")
    return sums.withColumn("result", result.cast("decimal(28,2)"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) with default parameters.
# ---------------------------------------------------------------------------

CLIENT_FACTSHEET_RETURNS_SQL = """
WITH usable AS (SELECT * FROM twr WHERE twr IS NOT NULL AND NOT isnan(twr) AND twr > -1),
starts(period, s) AS (VALUES ('now', DATE '2023-11-30'), ('month', DATE '2023-10-31'), ('quarter', DATE '2023-09-30'),
                             ('year', DATE '2022-12-31'), ('one_year', DATE '2022-11-30')),
found AS (SELECT portfolio_id, period, arg_max(twr, dt) AS v
       FROM usable JOIN starts ON dt BETWEEN s - INTERVAL 7 DAY AND s GROUP BY 1, 2),
wide AS (SELECT portfolio_id, max(v) FILTER (period = 'now') AS n, max(v) FILTER (period = 'month') AS m,
                max(v) FILTER (period = 'quarter') AS q, max(v) FILTER (period = 'year') AS y,
                max(v) FILTER (period = 'one_year') AS o FROM found GROUP BY 1)
SELECT portfolio_id, (1 + n) / (1 + m) - 1 AS month_to_date, (1 + n) / (1 + q) - 1 AS quarter_to_date,
       (1 + n) / (1 + y) - 1 AS year_to_date, (1 + n) / (1 + o) - 1 AS one_year, n AS since_inception
FROM wide WHERE n IS NOT NULL"""

CLIENT_QUARTERLY_STATEMENT_SQL = """
WITH closing AS (
  SELECT portfolio_id, CAST(date_trunc('quarter', dt) AS DATE) AS quarter_start, max(dt) AS day, arg_max(nav, dt) AS nav
  FROM nav WHERE nav IS NOT NULL GROUP BY 1, 2),
spans AS (
  SELECT *, coalesce(lag(day) OVER w, DATE '0001-01-01') AS after, coalesce(lag(nav) OVER w, 0) AS opening
  FROM closing WINDOW w AS (PARTITION BY portfolio_id ORDER BY quarter_start)),
flows AS (SELECT DISTINCT txn_id, portfolio_id, txn_dt, lower(trim(txn_type)) AS kind, amount
          FROM txn WHERE amount IS NOT NULL),
per AS (
  SELECT s.portfolio_id, s.quarter_start, s.opening, s.nav, sum(amount) FILTER (kind = 'deposit') AS dep,
         sum(amount) FILTER (kind = 'withdrawal') AS wit, sum(amount) FILTER (kind = 'fee') AS fee
  FROM spans s LEFT JOIN flows f ON f.portfolio_id = s.portfolio_id AND f.txn_dt > s.after AND f.txn_dt <= s.day
  GROUP BY ALL)
SELECT account_id, quarter_start, count(*) AS portfolios, sum(opening) AS opening_nav,
       coalesce(sum(dep), 0) AS deposits, coalesce(sum(wit), 0) AS withdrawals, coalesce(sum(fee), 0) AS fees,
       sum(nav) AS closing_nav, sum(nav) - sum(opening) - coalesce(sum(dep), 0) - coalesce(sum(wit), 0) AS result
FROM per JOIN (SELECT DISTINCT portfolio_id, account_id FROM portfolio) USING (portfolio_id) GROUP BY 1, 2"""
