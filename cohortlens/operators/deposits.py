"""The cash ledger: top-up checks, flow reports, fees and money-weighted returns.

The ledger is the largest table and one house portfolio may hold a large share
of its rows.  Every report here therefore reduces the ledger with a partial
(map-side) aggregate on a key that includes the date or week before any join
or window, so no task ever receives all rows of one portfolio; joins to the
portfolio and account dimensions happen after that reduction.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import MONDAY, date_lit, month_start, quarter_start, week_start
from ..functions import predicates
from ..functions.labels import canonical_txn_type, is_txn_type

MONEY = "decimal(18,2)"
DEFAULT_MIN_CREATED = "2022-10-03"
DEFAULT_MIN_NAV = 2000
DEFAULT_TOLERANCE = 5000
DEFAULT_LOOKBACK_DAYS = 7
DEFAULT_NAV_LAG_DAYS = 2
DEFAULT_FIRST_MONDAY = "2022-10-10"
DEFAULT_LAST_MONDAY = "2023-12-25"

TXN_COLUMNS = ["txn_id", "portfolio_id", "bank_number", "txn_dt", "txn_type", "amount", "product_line",
               "booking_text", "loaded_ts"]


def once_per_txn(txn: DataFrame) -> DataFrame:
    """Each txn_id once (repeated deliveries are identical rows).  Apply after row filters."""
    return txn.dropDuplicates(["txn_id"])


# ---------------------------------------------------------------------------
# Weekly top-up check
# ---------------------------------------------------------------------------

def _exact_flows(txn: DataFrame, last_day=None) -> DataFrame:
    """Ledger rows typed exactly Deposit or Withdrawal (other rows cannot change a top-up result)."""
    rows = txn.where(F.col("txn_type").isin("Deposit", "Withdrawal"))
    if last_day is not None:
        rows = rows.where(F.col("txn_dt") <= date_lit(last_day))
    return once_per_txn(rows).select("portfolio_id", "bank_number", "txn_dt",
                                     (F.col("txn_type") == "Deposit").alias("is_dep"), "amount")


def _qualify(groups: DataFrame, portfolio: DataFrame, crm_account: DataFrame, nav: DataFrame,
             min_created, min_nav, lookback_days: int, nav_lag_days: int) -> DataFrame:
    """Attach portfolio, account and dated NAV to candidate groups keyed by report_date."""
    R = F.col("report_date")
    pf = (portfolio.where((F.col("product_line") == "Wealth") & (F.col("current_nav") > F.lit(min_nav))
                          & (F.col("created_dt") >= date_lit(min_created)))
                   .select("portfolio_id", "account_id", "created_dt"))
    accounts = crm_account.select("account_id", "declared_assets")
    navs = (nav.select(F.col("portfolio_id").alias("_nav_pid"), F.col("dt").alias("_nav_dt"), "nav")
               .dropDuplicates(["_nav_pid", "_nav_dt"]))
    out = (groups.join(pf, "portfolio_id")
                 .where(predicates.seasoned(F.col("created_dt"), R, lookback_days))
                 .join(accounts, "account_id")
                 .join(navs, (F.col("portfolio_id") == F.col("_nav_pid"))
                       & (F.col("_nav_dt") == F.date_sub(R, nav_lag_days))))
    return out.select(R, "portfolio_id", "bank_number", "account_id", "created_dt",
                      F.col("net_deposit").cast(MONEY).alias("net_deposit"), "declared_assets", "nav",
                      "latest_deposit_dt")


def topup_candidates(txn: DataFrame, portfolio: DataFrame, crm_account: DataFrame, nav: DataFrame, report_date,
                     min_created=DEFAULT_MIN_CREATED, min_nav=DEFAULT_MIN_NAV,
                     lookback_days: int = DEFAULT_LOOKBACK_DAYS, nav_lag_days: int = DEFAULT_NAV_LAG_DAYS) -> DataFrame:
    """Repeat depositors for one report date R, on the ledger as of R (R itself included).

    The latest deposit must fall in ``[R - lookback_days, R)``, so a deposit on
    R defers the portfolio a week; deposits all on one date are not a top-up.
    """
    R = date_lit(report_date)
    rows = _exact_flows(txn, report_date)
    g = rows.groupBy("portfolio_id", "bank_number").agg(
        F.min(F.when(F.col("is_dep"), F.col("txn_dt"))).alias("_first"),
        F.max(F.when(F.col("is_dep"), F.col("txn_dt"))).alias("latest_deposit_dt"),
        F.sum("amount").alias("net_deposit"))
    cand = g.where((F.col("_first") != F.col("latest_deposit_dt"))
                   & (F.col("latest_deposit_dt") >= F.date_sub(R, lookback_days))
                   & (F.col("latest_deposit_dt") < R)).select("*", R.alias("report_date"))
    navs = nav.where(F.col("dt") == F.date_sub(R, nav_lag_days))
    return _qualify(cand, portfolio, crm_account, navs, min_created, min_nav, lookback_days, nav_lag_days)


WEEK_KEYS = ["portfolio_id", "bank_number", "report_date"]
WEEK_MONEY = "decimal(28,2)"


def ledger_weeks(flows: DataFrame) -> DataFrame:
    """Reduce exact Deposit/Withdrawal rows to one row per (portfolio, bank number, report Monday).

    A flow on day d belongs to bucket ``b = Monday on or before d + 7``: the
    report date whose one-week look-back covers d.  Per bucket: the week's net
    flow, the net flow and deposit flag of its first day (a Monday, which is
    the report date one week earlier), and the first and latest deposit dates.
    All columns combine by sum, min or max, so buckets of separate deliveries
    can be merged by aggregating again (see ``combine_weeks``).
    """
    d = F.col("txn_dt")
    on_monday = F.dayofweek(d) == MONDAY
    bucketed = flows.select("portfolio_id", "bank_number", "is_dep", "amount", d,
                            F.date_add(week_start(d), 7).alias("report_date"), on_monday.alias("_mon"))
    return bucketed.groupBy(*WEEK_KEYS).agg(
        F.sum("amount").cast(WEEK_MONEY).alias("_net_week"),
        F.sum(F.when(F.col("_mon"), F.col("amount"))).cast(WEEK_MONEY).alias("_net_mon"),
        F.max(F.when(F.col("is_dep"), d)).alias("latest_deposit_dt"),
        F.min(F.when(F.col("is_dep"), d)).alias("_first_in_week"),
        F.max(F.when(F.col("is_dep") & F.col("_mon"), 1)).alias("_dep_mon"))


def combine_weeks(weeks: DataFrame) -> DataFrame:
    """Merge bucket rows of the same key (from separate deliveries of disjoint transactions)."""
    return weeks.groupBy(*WEEK_KEYS).agg(
        F.sum("_net_week").cast(WEEK_MONEY).alias("_net_week"),
        F.sum("_net_mon").cast(WEEK_MONEY).alias("_net_mon"),
        F.max("latest_deposit_dt").alias("latest_deposit_dt"), F.min("_first_in_week").alias("_first_in_week"),
        F.max("_dep_mon").alias("_dep_mon"))


def candidates_from_weeks(weeks: DataFrame, start, end) -> DataFrame:
    """Repeat-depositor groups for every Monday R in ``[start, end]`` from the weekly buckets.

    Running windows over a group's buckets give, for R = b: net deposits up to
    R (all earlier weeks plus Monday R itself, read from the next bucket with a
    7-day range frame), whether R itself has a deposit, and the first deposit
    so far.  The window input is one row per group and week, however many
    transactions a portfolio has.
    """
    order = F.unix_date(F.col("report_date"))
    group = Window.partitionBy("portfolio_id", "bank_number").orderBy(order)
    so_far = group.rangeBetween(Window.unboundedPreceding, 0)
    next_bucket = group.rangeBetween(7, 7)
    running = weeks.select(
        "portfolio_id", "bank_number", "report_date", "latest_deposit_dt",
        F.sum("_net_week").over(so_far).alias("_net_before"),
        F.min("_first_in_week").over(so_far).alias("_first"),
        F.sum("_net_mon").over(next_bucket).alias("_net_on_r"),
        F.max("_dep_mon").over(next_bucket).alias("_dep_on_r"))
    net = F.when(F.col("_net_before").isNull() & F.col("_net_on_r").isNull(), None).otherwise(
        F.coalesce(F.col("_net_before"), F.lit(0)) + F.coalesce(F.col("_net_on_r"), F.lit(0)))
    return (running.where(F.col("latest_deposit_dt").isNotNull() & F.col("_dep_on_r").isNull()
                          & (F.col("_first") < F.col("latest_deposit_dt"))
                          & F.col("report_date").between(date_lit(start), date_lit(end)))
                   .select("portfolio_id", "bank_number", "report_date", "latest_deposit_dt",
                           net.alias("net_deposit")))


def saturday_navs(nav: DataFrame, start, end, nav_lag_days: int = DEFAULT_NAV_LAG_DAYS) -> DataFrame:
    """NAV rows that can be R - nav_lag_days for a Monday R in the range (filters reach the scan)."""
    dow = ((MONDAY - 1 - nav_lag_days) % 7) + 1
    return nav.where(F.col("dt").between(F.date_sub(date_lit(start), nav_lag_days),
                                         F.date_sub(date_lit(end), nav_lag_days))
                     & (F.dayofweek("dt") == dow))


def qualify_candidates(cands: DataFrame, portfolio: DataFrame, crm_account: DataFrame, nav: DataFrame,
                       min_created=DEFAULT_MIN_CREATED, min_nav=DEFAULT_MIN_NAV) -> DataFrame:
    """Attach portfolio, account and the NAV two days before each report date; drop groups that fail."""
    return _qualify(cands, portfolio, crm_account, nav, min_created, min_nav, DEFAULT_LOOKBACK_DAYS,
                    DEFAULT_NAV_LAG_DAYS)


def weekly_topup_candidates(txn: DataFrame, portfolio: DataFrame, crm_account: DataFrame, nav: DataFrame,
                            start=DEFAULT_FIRST_MONDAY, end=DEFAULT_LAST_MONDAY, min_created=DEFAULT_MIN_CREATED,
                            min_nav=DEFAULT_MIN_NAV) -> DataFrame:
    """``topup_candidates`` for every Monday R in ``[start, end]``, each on the ledger as of R.

    Instead of joining the ledger to every report date (which multiplies it by
    the number of Mondays), flows are reduced to weekly buckets by a partial
    aggregate (``ledger_weeks``) and the per-date conditions are read off
    running windows over those buckets (``candidates_from_weeks``).
    """
    weeks = ledger_weeks(_exact_flows(txn, end))
    cands = candidates_from_weeks(weeks, start, end)
    return qualify_candidates(cands, portfolio, crm_account, saturday_navs(nav, start, end), min_created, min_nav)


def deposit_check(candidates: DataFrame, tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """Add the check flag: 0 (flagged) when net deposits exceed declared assets + tolerance, else 1.

    Missing declared assets count as 0; equality and a missing net amount pass.
    Compared in decimal, so cents are exact.
    """
    declared = predicates.assets_or_zero(F.col("declared_assets"))
    flag = predicates.check_flag(F.col("net_deposit"), declared, tolerance)
    return candidates.select("report_date", "portfolio_id", "bank_number", "account_id", "created_dt",
                             "net_deposit", declared.alias("declared_assets"), "nav", "latest_deposit_dt",
                             flag.alias("check_flag"))


def weekly_topup_check(txn, portfolio, crm_account, nav, start=DEFAULT_FIRST_MONDAY, end=DEFAULT_LAST_MONDAY,
                       tolerance=DEFAULT_TOLERANCE, min_created=DEFAULT_MIN_CREATED, min_nav=DEFAULT_MIN_NAV):
    """The weekly anti-money-laundering report for every Monday in ``[start, end]``."""
    cands = weekly_topup_candidates(txn, portfolio, crm_account, nav, start, end, min_created, min_nav)
    return deposit_check(cands, tolerance)


def deposit_cohort_flags(checks: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Share of flagged weekly rows per (strategy, risk level); missing attributes form their own group."""
    rows = checks.join(portfolio.select("portfolio_id", "strategy", "risk_level"), "portfolio_id", "left")
    agg = rows.groupBy("strategy", "risk_level").agg(
        F.count(F.lit(1)).alias("checked"),
        F.sum(F.when(F.col("check_flag") == 0, 1).otherwise(0)).cast("long").alias("flagged"),
        F.count_distinct("portfolio_id").alias("portfolios"))
    return agg.select("strategy", "risk_level", "checked", "flagged",
                      (F.col("flagged") / F.col("checked")).alias("flag_rate"), "portfolios")


# ---------------------------------------------------------------------------
# Ledger extracts and cleaning
# ---------------------------------------------------------------------------

def transaction_extract(txn: DataFrame, portfolio: DataFrame, product_line: str = "Wealth") -> DataFrame:
    """Transactions of one product line with the portfolio's external id; unmapped portfolios drop.

    A portfolio with two external ids yields its transactions once per id.
    """
    rows = once_per_txn(txn.where(F.col("product_line") == product_line))
    links = (portfolio.where(F.col("external_id").isNotNull())
                      .select("portfolio_id", "external_id").distinct())
    return rows.join(links, "portfolio_id").select(*TXN_COLUMNS, "external_id")


def txn_quarantine_reason(canon):
    return (F.when(F.col("amount").isNull(), F.lit("null amount"))
             .when(canon.isNull(), F.lit("unknown transaction type"))
             .when((canon == "Withdrawal") & (F.col("amount") > 0), F.lit("positive withdrawal")))


def checked_txn(txn: DataFrame) -> DataFrame:
    """Each txn_id once, with its canonical type and ``reason``; a row with a reason can't be used and is as delivered."""
    rows = once_per_txn(txn).select(*TXN_COLUMNS, canonical_txn_type(F.col("txn_type")).alias("_type"))
    rows = rows.withColumn("reason", txn_quarantine_reason(F.col("_type")))
    return rows.withColumn("txn_type", F.when(F.col("reason").isNull(), F.col("_type")).otherwise(F.col("txn_type"))).drop("_type")


def txn_ingest(txn: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into clean rows (canonical type, each txn_id once) and quarantined rows with a reason."""
    rows = checked_txn(txn)
    return rows.where("reason IS NULL").drop("reason"), rows.where("reason IS NOT NULL")


# ---------------------------------------------------------------------------
# Flow reports
# ---------------------------------------------------------------------------

def _typed(txn: DataFrame, *types: str) -> DataFrame:
    """Rows whose type matches ``types`` ignoring case and space, each txn_id once; amounts may be null."""
    return once_per_txn(txn.where(is_txn_type(F.col("txn_type"), *types)))


def _flows(txn: DataFrame, *types: str) -> DataFrame:
    """``_typed`` rows with an amount."""
    return _typed(txn.where(F.col("amount").isNotNull()), *types)


def monthly_net_flows(txn: DataFrame) -> DataFrame:
    """Deposits, withdrawals, net flow and depositors per product line and calendar month.

    A null amount adds nothing to the sums, but its row still counts as a deposit or withdrawal.
    """
    rows = _typed(txn, "Deposit", "Withdrawal")
    dep = is_txn_type(F.col("txn_type"), "Deposit")
    zero = F.lit(0).cast(MONEY)
    agg = rows.groupBy("product_line", month_start(F.col("txn_dt")).alias("month")).agg(
        F.sum(F.when(dep, F.col("amount"))).alias("_dep"),
        F.sum(F.when(~dep, F.col("amount"))).alias("_wd"),
        F.sum("amount").alias("_net"),
        F.count_distinct(F.when(dep, F.col("portfolio_id"))).alias("depositors"))
    return agg.select("product_line", "month",
                      F.coalesce(F.col("_dep"), zero).cast(MONEY).alias("deposits"),
                      F.coalesce(F.col("_wd"), zero).cast(MONEY).alias("withdrawals"),
                      F.coalesce(F.col("_net"), zero).cast(MONEY).alias("net_flow"), "depositors")


def net_flow_rollup(txn: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Net flows for product line > strategy > month with subtotals and a grand total (``rollup``).

    Flows are first reduced per (portfolio, product line, month), so the join to
    the portfolio dimension and the rollup work on a small table.
    """
    rows = _flows(txn, "Deposit", "Withdrawal")
    per_pf = rows.groupBy("portfolio_id", "product_line", month_start(F.col("txn_dt")).alias("month")).agg(
        F.sum("amount").alias("_net"), F.count(F.lit(1)).alias("_n"))
    joined = per_pf.join(portfolio.select("portfolio_id", "strategy"), "portfolio_id", "left")
    level = F.grouping("product_line") + F.grouping("strategy") + F.grouping("month")
    rolled = joined.rollup("product_line", "strategy", "month").agg(
        level.alias("level"), F.sum("_net").alias("_net"), F.sum("_n").alias("flows"))
    return rolled.select(F.col("level").cast("int").alias("level"), "product_line", "strategy", "month",
                         F.col("_net").cast(MONEY).alias("net_flow"), F.col("flows").cast("long").alias("flows"))


def approx_weekly_depositors(txn: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct depositing portfolios per Monday-starting week and product line.

    HLL sketches merge map-side, so a week with many deposits costs one small
    sketch per task; with ``lg_config_k`` 14 the relative standard error is
    about 0.8%, and small counts stay in the sketch's exact list mode.
    Repeated deliveries do not change a distinct count, so no dedupe shuffle.
    """
    rows = txn.where(is_txn_type(F.col("txn_type"), "Deposit"))
    agg = rows.groupBy(week_start(F.col("txn_dt")).alias("week_start"), "product_line").agg(
        F.hll_sketch_agg("portfolio_id", lg_config_k).alias("_sk"))
    return agg.select("week_start", "product_line", F.hll_sketch_estimate("_sk").alias("depositors"))


def fee_totals_quarterly(txn: DataFrame) -> DataFrame:
    """Fees charged per portfolio and calendar quarter (amounts as stored, normally negative)."""
    rows = _flows(txn, "Fee")
    agg = rows.groupBy("portfolio_id", quarter_start(F.col("txn_dt")).alias("quarter_start")).agg(
        F.sum("amount").alias("_fees"), F.count(F.lit(1)).alias("fee_rows"))
    return agg.select("portfolio_id", "quarter_start", F.col("_fees").cast(MONEY).alias("fees"), "fee_rows")


def declared_assets_breach(txn: DataFrame, portfolio: DataFrame, crm_account: DataFrame, as_of="2023-12-31",
                           tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """Accounts whose lifetime net deposits over all their portfolios exceed declared assets + tolerance.

    ``portfolios`` counts those with deposits or withdrawals, also where all amounts are null.
    """
    rows = _typed(txn, "Deposit", "Withdrawal").where(F.col("txn_dt") <= date_lit(as_of))
    per_pf = rows.groupBy("portfolio_id").agg(F.sum("amount").alias("_net"))
    per_acct = (per_pf.join(portfolio.select("portfolio_id", "account_id"), "portfolio_id")
                      .groupBy("account_id").agg(F.sum("_net").alias("_net"), F.count(F.lit(1)).alias("portfolios")))
    declared = predicates.assets_or_zero(F.col("declared_assets"))
    out = per_acct.join(crm_account.select("account_id", "declared_assets"), "account_id")
    out = out.select("account_id", F.col("_net").cast(MONEY).alias("net_deposit"),
                     declared.alias("declared_assets"), "portfolios")
    return (out.where(F.col("net_deposit") > F.col("declared_assets") + F.lit(tolerance))
               .select("account_id", "net_deposit", "declared_assets",
                       (F.col("net_deposit") - F.col("declared_assets")).cast(MONEY).alias("excess"), "portfolios"))


def account_assets_vs_declared(nav: DataFrame, portfolio: DataFrame, crm_account: DataFrame, on_date="2023-12-29",
                               tolerance=DEFAULT_TOLERANCE) -> DataFrame:
    """Total NAV per client account on one date against the assets the client declared."""
    navs = (nav.where(F.col("dt") == date_lit(on_date)).select("portfolio_id", "nav")
               .dropDuplicates(["portfolio_id"]))
    rows = navs.join(portfolio.select("portfolio_id", "account_id"), "portfolio_id") \
               .join(crm_account.select("account_id", "declared_assets"), "account_id")
    agg = rows.groupBy("account_id", "declared_assets").agg(
        F.sum("nav").cast("decimal(28,2)").alias("held"), F.count(F.lit(1)).alias("portfolios"))
    over = F.col("held") > F.coalesce(F.col("declared_assets"), F.lit(0).cast(MONEY)) + F.lit(tolerance)
    return agg.select("account_id", "held", "declared_assets", "portfolios", over.alias("over_declared"))


def net_invested_capital(txn: DataFrame, nav: DataFrame) -> DataFrame:
    """Running net invested capital per portfolio and flow date, and gain over it at the latest NAV.

    The latest NAV on or before each flow date is an as-of lookup done as a
    window over the union of NAV and flow rows (NAV rows sort first on a date).
    """
    rows = _flows(txn, "Deposit", "Withdrawal")
    daily = rows.groupBy("portfolio_id", "txn_dt").agg(F.sum("amount").cast(MONEY).alias("day_flow"))
    navs = nav.select("portfolio_id", "dt", "nav").dropDuplicates(["portfolio_id", "dt"]).select(
        "portfolio_id", F.col("dt").alias("txn_dt"), F.lit(None).cast(MONEY).alias("day_flow"),
        F.struct(F.col("nav").cast(MONEY).alias("nav")).alias("held"), F.lit(0).alias("_kind"))
    both = daily.select("portfolio_id", "txn_dt", "day_flow", F.lit(None).cast("struct<nav:decimal(18,2)>").alias("held"),
                        F.lit(1).alias("_kind")).unionByName(navs)
    w = Window.partitionBy("portfolio_id").orderBy("txn_dt", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    marked = both.select("portfolio_id", "txn_dt", "day_flow", "_kind",
                         F.sum("day_flow").over(w).alias("invested"),
                         F.last("held", ignorenulls=True).over(w)["nav"].alias("last_nav")).where(F.col("_kind") == 1)
    invested = F.col("invested").cast("decimal(28,2)")
    gain = (F.col("last_nav") - F.col("invested")).cast("decimal(28,2)")
    return marked.select("portfolio_id", "txn_dt", "day_flow", invested.alias("invested"), "last_nav",
                         gain.alias("gain"))


# ---------------------------------------------------------------------------
# Money-weighted return
# ---------------------------------------------------------------------------

MWR_SCHEMA = T.StructType([T.StructField("portfolio_id", T.StringType()), T.StructField("mwr", T.DoubleType()),
                           T.StructField("flows", T.LongType())])


def _irr_solver(low: float = -0.99, high: float = 10.0, grid: int = 4000):
    """Build the per-portfolio solver as a closure, so Spark ships it to Python workers by value."""
    def roots_of(v0: float, v1: float, years: float, amounts: np.ndarray, ages: np.ndarray) -> list[float]:
        """Roots r in (low, high) of V0 (1+r)^years + sum a_i (1+r)^age_i - V1.

        They lie where the sign changes, or where the curve comes nearest to zero and
        touches it. No return at all is always tried.
        """
        ends = np.array([1 + low, 1 + high])
        x = np.r_[np.nextafter(ends[0], 2), np.geomspace(*ends, grid)[1:-1], np.nextafter(ends[1], 0)]
        x = np.union1d(x, 1.0)

        def f(g):
            g = np.asarray(g, dtype=float)
            total = v0 * g ** years - v1
            if len(amounts):
                total = total + (amounts[None, :] * g[:, None] ** ages[None, :]).sum(axis=1)
            return total

        y = f(x)
        side = np.sign(y)
        turns = 1 + np.nonzero((side[1:-1] != 0) & (side[1:-1] == side[:-2]) & (side[1:-1] == side[2:])
                               & (np.abs(y[1:-1]) <= np.abs(y[:-2])) & (np.abs(y[1:-1]) <= np.abs(y[2:])))[0]
        if len(turns):
            lo, hi, up = x[turns - 1], x[turns + 1], side[turns]
            for _ in range(100):
                a, b = lo + (hi - lo) / 3, hi - (hi - lo) / 3
                nearer = up * f(a) <= up * f(b)
                lo, hi = np.where(nearer, lo, a), np.where(nearer, b, hi)
            lowest = (lo + hi) / 2
            at = f(lowest)
            scale = abs(v0) + abs(v1) + np.abs(amounts).sum()
            touching = np.abs(at) <= 1e-12 * scale
            x, y = np.r_[x, lowest], np.r_[y, np.where(touching, 0.0, at)]
            order = np.argsort(x, kind="stable")
            x, y = x[order], y[order]
        found = list(x[y == 0] - 1)
        idx = np.nonzero(np.sign(y[:-1]) * np.sign(y[1:]) < 0)[0]
        if len(idx):
            lo, hi, flo = x[idx].copy(), x[idx + 1].copy(), y[idx]
            for _ in range(80):
                mid = (lo + hi) / 2
                fm = f(mid)
                left = np.sign(fm) == np.sign(flo)
                lo, flo, hi = np.where(left, mid, lo), np.where(left, fm, flo), np.where(left, hi, mid)
            found.extend(((lo + hi) / 2 - 1).tolist())
        return found

    def per_portfolio(pdf: pd.DataFrame) -> pd.DataFrame:
        v0, v1 = float(pdf["v0"].iloc[0]), float(pdf["v1"].iloc[0])
        flows = pdf[pdf["amount"].notna()]
        found = roots_of(v0, v1, float(pdf["years"].iloc[0]), flows["amount"].astype(float).to_numpy(),
                         flows["age"].astype(float).to_numpy())
        mwr = min(found, key=abs) if found else None
        n = int(flows["n"].sum()) if len(flows) else 0
        return pd.DataFrame({"portfolio_id": [pdf["portfolio_id"].iloc[0]], "mwr": [mwr], "flows": [n]})

    return roots_of, per_portfolio


def irr_roots(v0: float, v1: float, years: float, amounts, ages) -> list[float]:
    """Roots in (-0.99, 10) of the money-weighted return equation (see ``money_weighted_return``)."""
    return _irr_solver()[0](v0, v1, years, np.asarray(amounts, dtype=float), np.asarray(ages, dtype=float))


def money_weighted_return(txn: DataFrame, nav: DataFrame, start="2023-01-01", end="2023-12-31") -> DataFrame:
    """Annualised internal rate of return per portfolio over ``(start, end]`` from NAV and external flows.

    Flows are summed per day first (the cash-flow equation is linear in the
    amounts of one date), so each portfolio's group holds at most one row per
    day of the period whatever its number of transactions; the root search is
    vectorised numpy in ``applyInPandas``.
    """
    s, e = date_lit(start), date_lit(end)
    navs = nav.where(F.col("dt").isin(s, e)).groupBy("portfolio_id").agg(
        F.max(F.when(F.col("dt") == s, F.col("nav"))).alias("v0"),
        F.max(F.when(F.col("dt") == e, F.col("nav"))).alias("v1"),
        F.max(F.when(F.col("dt") == s, 1)).alias("_hs"), F.max(F.when(F.col("dt") == e, 1)).alias("_he"))
    navs = navs.where(F.col("_hs").isNotNull() & F.col("_he").isNotNull()).select("portfolio_id", "v0", "v1")
    rows = _flows(txn, "Deposit", "Withdrawal").where((F.col("txn_dt") > s) & (F.col("txn_dt") <= e))
    daily = rows.groupBy("portfolio_id", "txn_dt").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"))
    grouped = navs.join(daily, "portfolio_id", "left").select(
        "portfolio_id", F.col("v0").cast("double").alias("v0"), F.col("v1").cast("double").alias("v1"),
        (F.datediff(e, s) / 365.0).alias("years"), F.col("amount").cast("double").alias("amount"),
        (F.datediff(e, F.col("txn_dt")) / 365.0).alias("age"), "n")
    return grouped.groupBy("portfolio_id").applyInPandas(_irr_solver()[1], MWR_SCHEMA)


# First and latest deposit per portfolio and bank number among the transactions up to a date.
DEPOSIT_DATES_QUERY = """
SELECT portfolio_id, bank_number, min(txn_dt) FILTER (WHERE txn_type = 'Deposit') AS first_deposit_dt,
       max(txn_dt) FILTER (WHERE txn_type = 'Deposit') AS latest_deposit_dt
FROM txn WHERE txn_dt <= :reference_date GROUP BY portfolio_id, bank_number"""


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) with default parameters.
# ---------------------------------------------------------------------------

_TOPUP_TAIL = """
SELECT g.report_date, g.portfolio_id, g.bank_number, p.account_id, p.created_dt,
       CAST(g.net AS DECIMAL(18,2)) AS net_deposit, {declared} AS declared_assets, n.nav,
       g.latest_dep AS latest_deposit_dt{flag}
FROM g
JOIN (SELECT DISTINCT * FROM portfolio) p ON p.portfolio_id = g.portfolio_id
JOIN crm_account a ON a.account_id = p.account_id
JOIN (SELECT DISTINCT portfolio_id, dt, nav FROM nav) n ON n.portfolio_id = g.portfolio_id AND n.dt = g.report_date - 2
WHERE g.first_dep IS NOT NULL AND g.first_dep <> g.latest_dep
  AND g.latest_dep >= g.report_date - 7 AND g.latest_dep < g.report_date
  AND p.product_line = 'Wealth' AND p.created_dt >= DATE '2022-10-03' AND p.created_dt < g.report_date - 7
  AND p.current_nav > 2000"""

_TOPUP_GROUPS = """
WITH dates AS ({dates}),
tx AS (SELECT DISTINCT * FROM txn),
g AS (
  SELECT d.report_date, t.portfolio_id, t.bank_number,
         min(CASE WHEN t.txn_type = 'Deposit' THEN t.txn_dt END) AS first_dep,
         max(CASE WHEN t.txn_type = 'Deposit' THEN t.txn_dt END) AS latest_dep,
         sum(CASE WHEN t.txn_type IN ('Deposit', 'Withdrawal') THEN t.amount END) AS net
  FROM dates d JOIN tx t ON t.txn_dt <= d.report_date
  GROUP BY 1, 2, 3
)"""

TOPUP_CANDIDATES_SQL_TEMPLATE = (_TOPUP_GROUPS.replace("{dates}", "SELECT DATE '{report_date}' AS report_date")
                                 + _TOPUP_TAIL.replace("{declared}", "a.declared_assets").replace("{flag}", ""))

_MONDAYS = ("SELECT CAST(d AS DATE) AS report_date FROM "
            "generate_series(TIMESTAMP '2022-10-10', TIMESTAMP '2023-12-25', INTERVAL 7 DAY) t(d)")

WEEKLY_TOPUP_CHECK_SQL = (_TOPUP_GROUPS.replace("{dates}", _MONDAYS) + _TOPUP_TAIL.replace(
    "{declared}", "CAST(coalesce(a.declared_assets, 0) AS DECIMAL(18,2))").replace(
    "{flag}", ",\n       CASE WHEN g.net > coalesce(a.declared_assets, 0) + 5000 THEN 0 ELSE 1 END AS check_flag"))

DEPOSIT_COHORT_FLAGS_SQL = f"""WITH w AS ({WEEKLY_TOPUP_CHECK_SQL}),
pf AS (SELECT DISTINCT portfolio_id, strategy, risk_level FROM portfolio)
SELECT pf.strategy, pf.risk_level, count(*) AS checked, sum(CASE WHEN check_flag = 0 THEN 1 ELSE 0 END) AS flagged,
       sum(CASE WHEN check_flag = 0 THEN 1 ELSE 0 END) / count(*) AS flag_rate,
       count(DISTINCT w.portfolio_id) AS portfolios
FROM w LEFT JOIN pf USING (portfolio_id) GROUP BY 1, 2"""

TRANSACTION_EXTRACT_SQL = """
SELECT t.*, p.external_id
FROM (SELECT DISTINCT * FROM txn WHERE product_line = 'Wealth') t
JOIN (SELECT DISTINCT portfolio_id, external_id FROM portfolio WHERE external_id IS NOT NULL) p USING (portfolio_id)"""

_CANON = """CASE lower(regexp_replace(txn_type, '^\\s+|\\s+$', '', 'g'))
  WHEN 'deposit' THEN 'Deposit' WHEN 'withdrawal' THEN 'Withdrawal' WHEN 'fee' THEN 'Fee' WHEN 'buy' THEN 'Buy'
  WHEN 'sell' THEN 'Sell' WHEN 'dividend' THEN 'Dividend' WHEN 'tax' THEN 'Tax' WHEN 'transfer' THEN 'Transfer' END"""

TXN_INGEST_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM txn), c AS (SELECT t.*, {_CANON} AS canon FROM t)
SELECT txn_id, portfolio_id, bank_number, txn_dt, canon AS txn_type, amount, product_line, booking_text, loaded_ts
FROM c WHERE amount IS NOT NULL AND canon IS NOT NULL AND NOT (canon = 'Withdrawal' AND amount > 0)"""

_FLOWS = f"""flows AS (
  SELECT *, {_CANON} AS canon FROM (SELECT DISTINCT * FROM txn) t
  WHERE amount IS NOT NULL AND lower(regexp_replace(txn_type, '^\\s+|\\s+$', '', 'g')) IN ('deposit', 'withdrawal')
)"""
_TYPED = _FLOWS.replace("amount IS NOT NULL AND ", "")

MONTHLY_NET_FLOWS_SQL = f"""WITH {_TYPED}
SELECT product_line, CAST(date_trunc('month', txn_dt) AS DATE) AS month,
       CAST(coalesce(sum(CASE WHEN canon = 'Deposit' THEN amount END), 0) AS DECIMAL(18,2)) AS deposits,
       CAST(coalesce(sum(CASE WHEN canon = 'Withdrawal' THEN amount END), 0) AS DECIMAL(18,2)) AS withdrawals,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS net_flow,
       count(DISTINCT CASE WHEN canon = 'Deposit' THEN portfolio_id END) AS depositors
FROM flows GROUP BY 1, 2"""

NET_FLOW_ROLLUP_SQL = f"""WITH {_FLOWS},
j AS (SELECT f.product_line, p.strategy, CAST(date_trunc('month', f.txn_dt) AS DATE) AS month, f.amount
      FROM flows f LEFT JOIN (SELECT DISTINCT portfolio_id, strategy FROM portfolio) p USING (portfolio_id))
SELECT 0 AS level, product_line, strategy, month, CAST(sum(amount) AS DECIMAL(18,2)) AS net_flow, count(*) AS flows
FROM j GROUP BY product_line, strategy, month
UNION ALL
SELECT 1, product_line, strategy, NULL, CAST(sum(amount) AS DECIMAL(18,2)), count(*) FROM j GROUP BY product_line, strategy
UNION ALL
SELECT 2, product_line, NULL, NULL, CAST(sum(amount) AS DECIMAL(18,2)), count(*) FROM j GROUP BY product_line
UNION ALL
SELECT 3, NULL, NULL, NULL, CAST(sum(amount) AS DECIMAL(18,2)), count(*) FROM j"""

# Exact distinct counts; the estimates must be within 5% of these (and equal below 100).
APPROX_WEEKLY_DEPOSITORS_SQL = """
SELECT CAST(date_trunc('week', txn_dt) AS DATE) AS week_start, product_line, count(DISTINCT portfolio_id) AS depositors
FROM txn WHERE lower(regexp_replace(txn_type, '^\\s+|\\s+$', '', 'g')) = 'deposit' GROUP BY 1, 2"""

FEE_TOTALS_QUARTERLY_SQL = """
SELECT portfolio_id, CAST(date_trunc('quarter', txn_dt) AS DATE) AS quarter_start,
       CAST(sum(amount) AS DECIMAL(18,2)) AS fees, count(*) AS fee_rows
FROM (SELECT DISTINCT * FROM txn) t
WHERE amount IS NOT NULL AND lower(regexp_replace(txn_type, '^\\s+|\\s+$', '', 'g')) = 'fee'
GROUP BY 1, 2"""

DECLARED_ASSETS_BREACH_SQL = f"""WITH {_TYPED},
acct AS (
  SELECT p.account_id, CAST(sum(f.amount) AS DECIMAL(18,2)) AS net_deposit, count(DISTINCT f.portfolio_id) AS portfolios
  FROM flows f JOIN (SELECT DISTINCT portfolio_id, account_id FROM portfolio) p USING (portfolio_id)
  WHERE f.txn_dt <= DATE '2023-12-31' GROUP BY p.account_id
)
SELECT a.account_id, a.net_deposit, CAST(coalesce(c.declared_assets, 0) AS DECIMAL(18,2)) AS declared_assets,
       CAST(a.net_deposit - coalesce(c.declared_assets, 0) AS DECIMAL(18,2)) AS excess, a.portfolios
FROM acct a JOIN crm_account c USING (account_id)
WHERE a.net_deposit > coalesce(c.declared_assets, 0) + 5000"""

ACCOUNT_ASSETS_VS_DECLARED_SQL = """
WITH n AS (SELECT DISTINCT portfolio_id, nav FROM nav WHERE dt = DATE '2023-12-29'),
j AS (SELECT p.account_id, n.portfolio_id, n.nav FROM n JOIN (SELECT DISTINCT portfolio_id, account_id FROM portfolio) p
      USING (portfolio_id))
SELECT j.account_id, CAST(sum(j.nav) AS DECIMAL(28,2)) AS held, c.declared_assets, count(*) AS portfolios,
       sum(j.nav) > coalesce(c.declared_assets, 0) + 5000 AS over_declared
FROM j JOIN crm_account c USING (account_id) GROUP BY j.account_id, c.declared_assets"""

NET_INVESTED_CAPITAL_SQL = f"""WITH {_FLOWS},
d AS (SELECT portfolio_id, txn_dt, CAST(sum(amount) AS DECIMAL(18,2)) AS day_flow FROM flows GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(day_flow) OVER (PARTITION BY portfolio_id ORDER BY txn_dt) AS DECIMAL(28,2)) AS invested FROM d)
SELECT r.portfolio_id, r.txn_dt, r.day_flow, r.invested,
       (SELECT n.nav FROM nav n WHERE n.portfolio_id = r.portfolio_id AND n.dt <= r.txn_dt ORDER BY n.dt DESC LIMIT 1)
         AS last_nav,
       CAST((SELECT n.nav FROM nav n WHERE n.portfolio_id = r.portfolio_id AND n.dt <= r.txn_dt
             ORDER BY n.dt DESC LIMIT 1) - r.invested AS DECIMAL(28,2)) AS gain
FROM r"""
