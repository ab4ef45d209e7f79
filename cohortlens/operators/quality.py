"""Data-quality and reconciliation reports over the return, NAV and ledger feeds.

Per-portfolio reports are partial aggregates or windows partitioned by
portfolio (bounded by the number of days); nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import SATURDAY, SUNDAY
from ..functions.labels import is_txn_type
from .deposits import once_per_txn


def twr_quality_report(twr_raw: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Row, copy, gap, NULL, NaN, -1 and late-arrival counts per portfolio of the cumulative return feed.

    ``twr_raw`` is the feed as delivered (NaN not yet mapped to NULL).  A row is
    late when it arrived more than ``late_after_days`` after the end of its day
    (compared in epoch seconds, so the session time zone does not matter).
    """
    per_day = twr_raw.groupBy("portfolio_id", "dt").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("twr").alias("twr"),
        F.max("loaded_ts").alias("loaded_ts"))
    x = F.col("twr")
    late = F.unix_seconds(F.col("loaded_ts")) > (F.unix_date(F.col("dt")) + 1 + late_after_days) * 86400
    agg = per_day.groupBy("portfolio_id").agg(
        F.sum("_rows").alias("row_total"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count(F.lit(1)).alias("days"),
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.count(F.when(x.isNull(), 1)).alias("null_twr"),
        F.count(F.when(F.isnan(x), 1)).alias("nan_twr"),
        F.count(F.when(~F.isnan(x) & (x <= -1), 1)).alias("minus_one_twr"),
        F.count(F.when(late, 1)).alias("late_rows"))
    return agg.select("portfolio_id", F.col("row_total").cast("long").alias("row_total"),
                      F.col("repeated_rows").cast("long").alias("repeated_rows"), "days", "first_dt", "last_dt",
                      (F.datediff("last_dt", "first_dt") + 1 - F.col("days")).cast("long").alias("missing_days"),
                      "null_twr", "nan_twr", "minus_one_twr", "late_rows")


def nav_gap_report(nav: DataFrame) -> DataFrame:
    """Runs of calendar days without a NAV row inside each portfolio's NAV history."""
    days = nav.select("portfolio_id", "dt").distinct()
    w = Window.partitionBy("portfolio_id").orderBy("dt")
    nxt = days.select("portfolio_id", "dt", F.lead("dt").over(w).alias("_next"))
    gaps = nxt.where(F.datediff("_next", "dt") > 1).select(
        "portfolio_id", F.date_add("dt", 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"))
    n = F.datediff("gap_end", "gap_start") + 1
    start_dow = F.dayofweek("gap_start")
    weekend_only = ((n == 1) & start_dow.isin(SATURDAY, SUNDAY)) | ((n == 2) & (start_dow == SATURDAY))
    return gaps.select("portfolio_id", "gap_start", "gap_end", n.cast("int").alias("days"),
                       weekend_only.alias("weekend_only"))


def twr_daily_consistency(twr: DataFrame, daily_return: DataFrame, threshold: float = 0.0001) -> DataFrame:
    """Reconcile the daily-return feed with returns implied by consecutive calendar days of the cumulative series."""
    valid = (twr.where(F.col("twr").isNotNull() & (F.col("twr") > -1))
                .select("portfolio_id", "dt", "twr").dropDuplicates(["portfolio_id", "dt"]))
    w = Window.partitionBy("portfolio_id").orderBy("dt")
    lagged = valid.select("portfolio_id", "dt", "twr", F.lag("dt").over(w).alias("_pdt"),
                          F.lag("twr").over(w).alias("_ptwr"))
    implied = lagged.where(F.datediff("dt", "_pdt") == 1).select(
        "portfolio_id", "dt", ((1 + F.col("twr")) / (1 + F.col("_ptwr")) - 1).alias("implied"))
    reported = daily_return.select("portfolio_id", "dt", F.col("daily_return").alias("reported")) \
                           .dropDuplicates(["portfolio_id", "dt"])
    both = implied.join(reported, ["portfolio_id", "dt"], "full")
    diff = F.col("reported") - F.col("implied")
    status = (F.when(F.col("implied").isNull(), F.lit("missing_implied"))
               .when(F.col("reported").isNull(), F.lit("missing_reported"))
               .when(F.abs(diff) <= threshold, F.lit("match")).otherwise(F.lit("mismatch")))
    return both.select("portfolio_id", "dt", "implied", "reported", diff.alias("diff"), status.alias("status"))


def nav_flow_return_check(nav: DataFrame, twr: DataFrame, txn: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Does a NAV change equal the return on the previous NAV plus that day's external flows?

    For each portfolio and NAV date with a NAV on the previous calendar day and
    a valid return on both days: expected = prev_nav * (1 + daily return) + net
    deposits and withdrawals of the day; residual = nav - expected, and
    ``consistent`` when ``|residual| <= tolerance * prev_nav`` (relative check, so
    rounding of large books does not flag).
    """
    navs = (nav.select("portfolio_id", "dt", F.col("nav").cast("double").alias("nav"))
               .dropDuplicates(["portfolio_id", "dt"]))
    valid = twr.where(F.col("twr").isNotNull() & (F.col("twr") > -1)).select("portfolio_id", "dt", "twr") \
               .dropDuplicates(["portfolio_id", "dt"])
    is_flow = is_txn_type(F.col("txn_type"), "Deposit", "Withdrawal") & F.col("amount").isNotNull()
    flows = once_per_txn(txn.where(is_flow))
    day_flows = flows.groupBy("portfolio_id", F.col("txn_dt").alias("dt")).agg(
        F.sum("amount").cast("double").alias("flow"))
    w = Window.partitionBy("portfolio_id").orderBy("dt")
    rows = navs.join(valid, ["portfolio_id", "dt"], "left")
    lagged = rows.select("portfolio_id", "dt", "nav", "twr", F.lag("dt").over(w).alias("_pdt"),
                         F.lag("nav").over(w).alias("prev_nav"), F.lag("twr").over(w).alias("_ptwr"))
    paired = lagged.where((F.datediff("dt", "_pdt") == 1) & F.col("twr").isNotNull() & F.col("_ptwr").isNotNull())
    r = (1 + F.col("twr")) / (1 + F.col("_ptwr")) - 1
    out = paired.join(day_flows, ["portfolio_id", "dt"], "left").select(
        "portfolio_id", "dt", "prev_nav", "nav", r.alias("daily_return"),
        F.coalesce(F.col("flow"), F.lit(0.0)).alias("flow"))
    expected = F.col("prev_nav") * (1 + F.col("daily_return")) + F.col("flow")
    out = out.select("*", expected.alias("expected_nav"))
    residual = F.col("nav") - F.col("expected_nav")
    return out.select("portfolio_id", "dt", "prev_nav", "nav", "daily_return", "flow", "expected_nav",
                      residual.alias("residual"),
                      (F.abs(residual) <= F.lit(tolerance) * F.abs(F.col("prev_nav"))).alias("consistent"))


def portfolio_lifecycle(portfolio: DataFrame, twr: DataFrame, nav: DataFrame, txn: DataFrame) -> DataFrame:
    """Key dates and latest values per portfolio across returns, NAV and the ledger.

    Each feed is reduced to one row per portfolio by a partial aggregate before
    the joins, so the joins see portfolio-sized inputs.
    """
    t = twr.groupBy("portfolio_id").agg(F.min("dt").alias("first_twr_dt"), F.max("dt").alias("last_twr_dt"))
    n = nav.groupBy("portfolio_id").agg(F.max(F.struct("dt", "nav")).alias("_l"))
    n = n.select("portfolio_id", F.col("_l.dt").alias("last_nav_dt"), F.col("_l.nav").alias("last_nav"))
    dep = is_txn_type(F.col("txn_type"), "Deposit")
    x = txn.groupBy("portfolio_id").agg(
        F.min(F.when(dep, F.col("txn_dt"))).alias("first_deposit_dt"),
        F.max(F.when(dep, F.col("txn_dt"))).alias("last_deposit_dt"),
        F.count_distinct("txn_id").alias("txn_rows"))
    out = (portfolio.select("portfolio_id", "state", "created_dt")
                    .join(t, "portfolio_id", "left").join(n, "portfolio_id", "left").join(x, "portfolio_id", "left"))
    return out.select("portfolio_id", "state", "created_dt", "first_twr_dt", "last_twr_dt", "last_nav_dt", "last_nav",
                      "first_deposit_dt", "last_deposit_dt",
                      F.coalesce(F.col("txn_rows"), F.lit(0)).cast("long").alias("txn_rows"))


def approx_nav_quantiles(nav: DataFrame, portfolio: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate NAV deciles (p10, p50, p90), count and exact total per month end and product line."""
    month_end = nav.where(F.col("dt") == F.last_day("dt")).select("portfolio_id", "dt", "nav") \
                   .dropDuplicates(["portfolio_id", "dt"])
    rows = month_end.join(portfolio.select("portfolio_id", "product_line"), "portfolio_id", "left")
    q = F.percentile_approx("nav", [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy(F.col("dt").alias("month_end"), "product_line").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.sum("nav").alias("_t"))
    return agg.select("month_end", "product_line", "n", *[F.col("_q")[i].cast("decimal(18,2)").alias(a)
                                                          for i, a in enumerate(["p10", "p50", "p90"])],
                      F.col("_t").cast("decimal(28,2)").alias("total_nav"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

TWR_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT portfolio_id, dt, count(*) AS n, any_value(twr) AS twr, max(loaded_ts) AS loaded_ts FROM twr GROUP BY 1, 2
)
SELECT portfolio_id, sum(n)::BIGINT AS row_total, (sum(n) - count(*))::BIGINT AS repeated_rows, count(*) AS days,
       min(dt) AS first_dt, max(dt) AS last_dt, (max(dt) - min(dt) + 1 - count(*))::BIGINT AS missing_days,
       count(*) FILTER (WHERE twr IS NULL) AS null_twr, count(*) FILTER (WHERE isnan(twr)) AS nan_twr,
       count(*) FILTER (WHERE NOT isnan(twr) AND twr <= -1) AS minus_one_twr,
       count(*) FILTER (WHERE epoch(loaded_ts) > (epoch(dt::TIMESTAMP) + 4 * 86400)) AS late_rows
FROM d GROUP BY portfolio_id"""

NAV_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT portfolio_id, dt FROM nav),
n AS (SELECT portfolio_id, dt, lead(dt) OVER (PARTITION BY portfolio_id ORDER BY dt) AS nx FROM d)
SELECT portfolio_id, dt + 1 AS gap_start, nx - 1 AS gap_end, CAST(nx - dt - 1 AS INTEGER) AS days,
       NOT EXISTS (SELECT 1 FROM generate_series(CAST(dt + 1 AS TIMESTAMP), CAST(nx - 1 AS TIMESTAMP), INTERVAL 1 DAY) g(x)
                   WHERE dayofweek(x) NOT IN (0, 6)) AS weekend_only
FROM n WHERE nx - dt > 1"""

TWR_DAILY_CONSISTENCY_SQL = """
WITH v AS (SELECT DISTINCT portfolio_id, dt, twr FROM twr WHERE twr IS NOT NULL AND NOT isnan(twr) AND twr > -1),
imp AS (SELECT a.portfolio_id, a.dt, (1 + a.twr) / (1 + b.twr) - 1 AS implied
        FROM v a JOIN v b ON b.portfolio_id = a.portfolio_id AND b.dt = a.dt - 1),
rep AS (SELECT DISTINCT portfolio_id, dt, CASE WHEN isnan(daily_return) THEN NULL ELSE daily_return END AS reported
        FROM daily_return)
SELECT coalesce(imp.portfolio_id, rep.portfolio_id) AS portfolio_id, coalesce(imp.dt, rep.dt) AS dt,
       imp.implied, rep.reported, rep.reported - imp.implied AS diff,
       CASE WHEN imp.implied IS NULL THEN 'missing_implied' WHEN rep.reported IS NULL THEN 'missing_reported'
            WHEN abs(rep.reported - imp.implied) <= 0.0001 THEN 'match' ELSE 'mismatch' END AS status
FROM imp FULL JOIN rep ON imp.portfolio_id = rep.portfolio_id AND imp.dt = rep.dt"""

PORTFOLIO_LIFECYCLE_SQL = """
WITH p AS (SELECT DISTINCT portfolio_id, state, created_dt FROM portfolio),
t AS (SELECT portfolio_id, min(dt) AS first_twr_dt, max(dt) AS last_twr_dt FROM twr GROUP BY 1),
n AS (SELECT portfolio_id, max(dt) AS last_nav_dt, arg_max(nav, dt) AS last_nav FROM nav GROUP BY 1),
x AS (SELECT portfolio_id,
             min(txn_dt) FILTER (WHERE lower(regexp_replace(txn_type, '^\\s+|\\s+$', '', 'g')) = 'deposit') AS first_deposit_dt,
             max(txn_dt) FILTER (WHERE lower(regexp_replace(txn_type, '^\\s+|\\s+$', '', 'g')) = 'deposit') AS last_deposit_dt,
             count(DISTINCT txn_id) AS txn_rows FROM txn GROUP BY 1)
SELECT p.portfolio_id, p.state, p.created_dt, t.first_twr_dt, t.last_twr_dt, n.last_nav_dt, n.last_nav,
       x.first_deposit_dt, x.last_deposit_dt, coalesce(x.txn_rows, 0) AS txn_rows
FROM p LEFT JOIN t USING (portfolio_id) LEFT JOIN n USING (portfolio_id) LEFT JOIN x USING (portfolio_id)"""

# Exact quantiles by rank ceil(p * n); the approximate ones must lie within the rank tolerance of these.
APPROX_NAV_QUANTILES_SQL = """
WITH m AS (SELECT DISTINCT portfolio_id, dt, nav FROM nav WHERE dt = last_day(dt)),
j AS (SELECT m.dt AS month_end, p.product_line, m.nav FROM m LEFT JOIN (SELECT DISTINCT portfolio_id, product_line
      FROM portfolio) p USING (portfolio_id))
SELECT month_end, product_line, count(*) AS n,
       list_sort(list(nav))[CAST(greatest(ceil(0.1 * count(*)), 1) AS BIGINT)] AS p10,
       list_sort(list(nav))[CAST(greatest(ceil(0.5 * count(*)), 1) AS BIGINT)] AS p50,
       list_sort(list(nav))[CAST(greatest(ceil(0.9 * count(*)), 1) AS BIGINT)] AS p90,
       CAST(sum(nav) AS DECIMAL(28,2)) AS total_nav
FROM j GROUP BY 1, 2"""
