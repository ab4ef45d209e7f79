"""Return series of single portfolios: business-day returns and the statistics built on them.

All per-portfolio work runs in windows partitioned by ``portfolio_id``; a
portfolio's history is bounded by the number of calendar days, so no window
partition grows with the number of portfolios.  Repeated deliveries are
collapsed by a partial aggregate before the window's shuffle; after it, the
chain (lag, fold, compound, monthly roll-up) reuses one partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import date_lit, fold_weekend, month_start
from ..functions.predicates import in_date_range, positive_growth

TRADING_DAYS = 252


def _ids_filter(df: DataFrame, ids, column: str = "portfolio_id") -> DataFrame:
    """Keep rows whose key is in ``ids``: a Python collection (``isin``) or a DataFrame (semi-join)."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias(column)).where(F.col(column).isNotNull())
        return df.join(keys, column, "left_semi")
    ids = list(ids)
    if not ids:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(ids))


def _date_range(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    if start is None and end is None:
        return df
    return df.where(in_date_range(F.col(column), start, end))


def twr_series(twr: DataFrame, ids=None, start=None, end=None) -> DataFrame:
    """Cumulative return history of the given portfolios, newest first per portfolio."""
    rows = _date_range(_ids_filter(twr, ids), "dt", start, end)
    return (rows.select("portfolio_id", "dt", "twr")
                .dropDuplicates(["portfolio_id", "dt"])
                .orderBy(F.col("portfolio_id"), F.col("dt").desc()))


def nav_series(nav: DataFrame, ids=None, start=None, end=None) -> DataFrame:
    """NAV history of the given portfolios, newest first per portfolio."""
    rows = _date_range(_ids_filter(nav, ids), "dt", start, end)
    return (rows.select("portfolio_id", "dt", "nav")
                .dropDuplicates(["portfolio_id", "dt"])
                .orderBy(F.col("portfolio_id"), F.col("dt").desc()))


def period_return(twr: DataFrame, start, end) -> DataFrame:
    """Return over ``(start, end]`` from the cumulative values on both exact dates.

    Only the two dates are read (the filter reaches the Parquet scan); portfolios
    missing either date are left out.
    """
    if start is None or end is None:
        raise ValueError("period_return needs both a start and an end date")
    s, e = date_lit(start), date_lit(end)
    rows = twr.where(F.col("dt").isin(s, e))
    on_start, on_end = F.col("dt") == s, F.col("dt") == e
    per = rows.groupBy("portfolio_id").agg(
        F.max(F.when(on_start, 1)).alias("_has_start"),
        F.max(F.when(on_end, 1)).alias("_has_end"),
        F.max(F.when(on_start, F.col("twr"))).alias("twr_start"),
        F.max(F.when(on_end, F.col("twr"))).alias("twr_end"),
    )
    ret = F.try_divide(1 + F.col("twr_end"), 1 + F.col("twr_start")) - 1
    return (per.where(F.col("_has_start").isNotNull() & F.col("_has_end").isNotNull())
               .select("portfolio_id", "twr_start", "twr_end",
                       F.when(F.col("twr_start") == -1, None).otherwise(ret).alias("period_return")))


def daily_from_cumulative(twr: DataFrame) -> DataFrame:
    """Daily returns implied by consecutive observed rows of the cumulative series.

    The previous value is the row before in date order (across gaps), 0 for a
    portfolio's first row; a NULL or a value of -1 or below drops the row and the
    one after it.  Copies are removed first by an aggregate whose map-side
    partial step collapses them before any shuffle, so even a row delivered
    millions of times never reaches one task whole.  Columns: portfolio_id, dt,
    daily_return.
    """
    rows = twr.select("portfolio_id", "dt", "twr").dropDuplicates(["portfolio_id", "dt"])
    w = Window.partitionBy("portfolio_id").orderBy("dt")
    lagged = rows.select("portfolio_id", "dt", "twr", F.lag("twr", 1, 0.0).over(w).alias("_prev"))
    kept = lagged.where(positive_growth(F.col("twr"), F.col("_prev")))
    return kept.select("portfolio_id", "dt",
                       ((1 + F.col("twr")) / (1 + F.col("_prev")) - 1).alias("daily_return"))


def business_day_returns(twr: DataFrame, start=None, end=None) -> DataFrame:
    """Cumulative returns -> one return per portfolio and business day.

    Saturday and Sunday are compounded into the Friday before.  The previous value
    is taken over the full history; ``start``/``end`` apply to the folded date
    last.  Rows after ``end + 2`` days can never fold into the range and are
    filtered at the scan.
    """
    rows = twr
    if end is not None:
        rows = rows.where(F.col("dt") <= F.date_add(date_lit(end), 2))
    daily = daily_from_cumulative(rows)
    folded = daily.select("portfolio_id", fold_weekend(F.col("dt")).alias("dt"), "daily_return")
    out = (folded.groupBy("portfolio_id", "dt")
                 .agg((F.product(1 + F.col("daily_return")) - 1).alias("business_day_return")))
    return _date_range(out, "dt", start, end)


def portfolio_monthly_returns(bdr: DataFrame) -> DataFrame:
    """Calendar-month return per portfolio from business-day returns (a folded Friday keeps its month)."""
    return (bdr.groupBy("portfolio_id", month_start(F.col("dt")).alias("month"))
               .agg((F.product(1 + F.col("business_day_return")) - 1).alias("monthly_return"),
                    F.count(F.lit(1)).alias("days")))


def rolling_volatility(bdr: DataFrame, n: int = 21) -> DataFrame:
    """Sample standard deviation of the last ``n`` business-day returns by row, per portfolio."""
    w = Window.partitionBy("portfolio_id").orderBy("dt").rowsBetween(-(n - 1), 0)
    r = F.col("business_day_return")
    out = bdr.select("portfolio_id", "dt", F.stddev_samp(r).over(w).alias("volatility"),
                     F.count(r).over(w).alias("_n"))
    return (out.where(F.col("_n") >= n)
               .select("portfolio_id", "dt", "volatility",
                       (F.col("volatility") * math.sqrt(TRADING_DAYS)).alias("annualised")))


def _days(c: Column) -> Column:
    return F.unix_date(c)


def max_drawdown(twr: DataFrame, start=None, end=None) -> DataFrame:
    """Largest peak-to-trough fall of ``1 + twr`` per portfolio over a date range.

    The running peak carries its own date (earliest on ties) in one window pass;
    the trough is the earliest row with the smallest drawdown.
    """
    rows = _date_range(twr, "dt", start, end)
    rows = rows.where(F.col("twr").isNotNull() & (F.col("twr") > -1)).dropDuplicates(["portfolio_id", "dt"])
    g = 1 + F.col("twr")
    w = Window.partitionBy("portfolio_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct(g.alias("g"), (-_days(F.col("dt"))).alias("neg_day"))).over(w)
    marked = rows.select("portfolio_id", "dt", g.alias("g"), peak.alias("_peak"))
    dd = F.col("g") / F.col("_peak.g") - 1
    trough = F.min(F.struct(dd.alias("dd"), F.col("dt").alias("trough_dt"),
                            F.date_from_unix_date(-F.col("_peak.neg_day")).alias("peak_dt")))
    return (marked.groupBy("portfolio_id").agg(trough.alias("_t"))
                  .select("portfolio_id", F.col("_t.dd").alias("max_drawdown"),
                          F.col("_t.peak_dt").alias("peak_dt"), F.col("_t.trough_dt").alias("trough_dt")))


def portfolio_period_summary(bdr: DataFrame, start, end) -> DataFrame:
    """Compounded return, annualised volatility, drawdown and day count per portfolio over a range."""
    rows = _date_range(bdr, "dt", start, end)
    r = F.col("business_day_return")
    w = Window.partitionBy("portfolio_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    growth = rows.select("portfolio_id", "dt", r, F.product(1 + r).over(w).alias("_run"))
    peaked = growth.select("*", F.greatest(F.lit(1.0), F.max("_run").over(w)).alias("_peak"))
    return peaked.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("days"),
        (F.product(1 + r) - 1).alias("period_return"),
        (F.stddev_samp(r) * math.sqrt(TRADING_DAYS)).alias("volatility"),
        F.min(F.col("_run") / F.col("_peak") - 1).alias("max_drawdown"),
    )


def return_outliers(bdr: DataFrame, k: float = 5.0, min_returns: int = 20) -> DataFrame:
    """Business-day returns more than ``k`` standard deviations from the portfolio's own mean."""
    r = F.col("business_day_return")
    w = Window.partitionBy("portfolio_id")
    stats = bdr.select("portfolio_id", "dt", r, F.avg(r).over(w).alias("_mean"),
                       F.stddev_samp(r).over(w).alias("_sd"), F.count(r).over(w).alias("_n"))
    z = (r - F.col("_mean")) / F.col("_sd")
    return (stats.where((F.col("_n") >= min_returns) & (F.col("_sd") != 0))
                 .select("portfolio_id", "dt", "business_day_return", z.alias("z"))
                 .where(F.abs(F.col("z")) > k))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, with default parameters.
# Written in the plain form -- window plus DISTINCT-free grouping, per-date
# self-comparisons -- so that it checks the rewrites above.
# ---------------------------------------------------------------------------

BUSINESS_DAY_RETURNS_CTE = """
bdr_obs AS (
  SELECT DISTINCT portfolio_id, dt, CASE WHEN isnan(twr) THEN NULL ELSE twr END AS twr FROM twr
),
bdr_lag AS (
  SELECT portfolio_id, dt, twr, LAG(twr, 1, 0) OVER (PARTITION BY portfolio_id ORDER BY dt) AS prev
  FROM bdr_obs
),
bdr_daily AS (
  SELECT portfolio_id,
         CASE dayofweek(dt) WHEN 6 THEN CAST(dt - INTERVAL 1 DAY AS DATE)
                            WHEN 0 THEN CAST(dt - INTERVAL 2 DAY AS DATE) ELSE dt END AS dt,
         (1 + twr) / (1 + prev) - 1 AS r
  FROM bdr_lag WHERE twr + 1 > 0 AND prev + 1 > 0
),
bdr AS (
  SELECT portfolio_id, dt, product(1 + r) - 1 AS business_day_return
  FROM bdr_daily GROUP BY portfolio_id, dt
)"""

BUSINESS_DAY_RETURNS_SQL = f"WITH {BUSINESS_DAY_RETURNS_CTE}\nSELECT * FROM bdr"

TWR_SERIES_SQL = """
SELECT DISTINCT t.portfolio_id, t.dt, CASE WHEN isnan(t.twr) THEN NULL ELSE t.twr END AS twr
FROM twr t WHERE t.portfolio_id IN (SELECT portfolio_id FROM portfolio)
ORDER BY t.portfolio_id, t.dt DESC"""

NAV_SERIES_SQL = """
SELECT DISTINCT n.portfolio_id, n.dt, n.nav
FROM nav n WHERE n.portfolio_id IN (SELECT portfolio_id FROM portfolio)
ORDER BY n.portfolio_id, n.dt DESC"""

PERIOD_RETURN_SQL_TEMPLATE = """
WITH s AS (SELECT DISTINCT portfolio_id, CASE WHEN isnan(twr) THEN NULL ELSE twr END AS v
           FROM twr WHERE dt = DATE '{start}'),
     e AS (SELECT DISTINCT portfolio_id, CASE WHEN isnan(twr) THEN NULL ELSE twr END AS v
           FROM twr WHERE dt = DATE '{end}')
SELECT s.portfolio_id, s.v AS twr_start, e.v AS twr_end,
       CASE WHEN s.v = -1 THEN NULL ELSE (1 + e.v) / (1 + s.v) - 1 END AS period_return
FROM s JOIN e USING (portfolio_id)"""

PORTFOLIO_MONTHLY_RETURNS_SQL = f"""WITH {BUSINESS_DAY_RETURNS_CTE}
SELECT portfolio_id, CAST(date_trunc('month', dt) AS DATE) AS month,
       product(1 + business_day_return) - 1 AS monthly_return, count(*) AS days
FROM bdr GROUP BY 1, 2"""

ROLLING_VOLATILITY_SQL = f"""WITH {BUSINESS_DAY_RETURNS_CTE},
roll AS (
  SELECT portfolio_id, dt,
         stddev_samp(business_day_return) OVER w AS volatility,
         count(business_day_return) OVER w AS n
  FROM bdr WINDOW w AS (PARTITION BY portfolio_id ORDER BY dt ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
)
SELECT portfolio_id, dt, volatility, volatility * sqrt(252) AS annualised FROM roll WHERE n >= 21"""

MAX_DRAWDOWN_SQL = """
WITH g AS (
  SELECT DISTINCT portfolio_id, dt, 1 + twr AS g FROM twr
  WHERE dt BETWEEN DATE '2022-07-01' AND DATE '2023-12-31'
    AND twr IS NOT NULL AND NOT isnan(twr) AND twr > -1
),
peaks AS (
  SELECT a.portfolio_id, a.dt, a.g,
         (SELECT max(b.g) FROM g b WHERE b.portfolio_id = a.portfolio_id AND b.dt <= a.dt) AS peak
  FROM g a
),
dd AS (
  SELECT p.portfolio_id, p.dt, p.g / p.peak - 1 AS drawdown,
         (SELECT min(b.dt) FROM g b WHERE b.portfolio_id = p.portfolio_id AND b.dt <= p.dt AND b.g = p.peak) AS peak_dt
  FROM peaks p
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY drawdown, dt) AS rn FROM dd
)
SELECT portfolio_id, drawdown AS max_drawdown, peak_dt, dt AS trough_dt FROM ranked WHERE rn = 1"""

PORTFOLIO_PERIOD_SUMMARY_SQL = f"""WITH {BUSINESS_DAY_RETURNS_CTE},
inr AS (SELECT * FROM bdr WHERE dt BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'),
run AS (
  SELECT a.portfolio_id, a.dt, a.business_day_return AS r,
         (SELECT product(1 + b.business_day_return) FROM inr b
          WHERE b.portfolio_id = a.portfolio_id AND b.dt <= a.dt) AS running
  FROM inr a
),
peak AS (
  SELECT a.*, greatest(1.0, (SELECT max(b.running) FROM run b
                             WHERE b.portfolio_id = a.portfolio_id AND b.dt <= a.dt)) AS peak
  FROM run a
)
SELECT portfolio_id, count(*) AS days, product(1 + r) - 1 AS period_return,
       stddev_samp(r) * sqrt(252) AS volatility, min(running / peak - 1) AS max_drawdown
FROM peak GROUP BY portfolio_id"""

RETURN_OUTLIERS_SQL = f"""WITH {BUSINESS_DAY_RETURNS_CTE},
stats AS (
  SELECT portfolio_id, avg(business_day_return) AS m, stddev_samp(business_day_return) AS sd,
         count(business_day_return) AS n
  FROM bdr GROUP BY portfolio_id
)
SELECT b.portfolio_id, b.dt, b.business_day_return, (b.business_day_return - s.m) / s.sd AS z
FROM bdr b JOIN stats s USING (portfolio_id)
WHERE s.n >= 20 AND s.sd <> 0 AND abs((b.business_day_return - s.m) / s.sd) > 5"""
