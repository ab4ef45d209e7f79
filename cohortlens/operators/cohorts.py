"""Fixed cohorts: a roster of external ids per (strategy, risk level) label.

Flow of the flagship report, as one plan for all cohorts:

    roster -> distinct (cohort, external_id) -> portfolios carrying the id
           -> first return date per portfolio (partial aggregate of a pruned scan)
           -> eligible members -> semi-join the return feed to their portfolios
           -> business-day returns (one shuffle by portfolio) -> join the
              (cohort, portfolio) pairs -> mean per cohort and date.

The roster side is small next to the return feed; joins to it carry no hint,
so the planner (and adaptive execution, from measured sizes) decides whether
to broadcast it.  Cohort-level aggregates are partial aggregates, so a cohort
holding a third of all portfolios does not load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import date_lit, month_start
from ..functions.labels import label_risk_level, label_strategy
from ..session import ensure_checkpoint_dir
from .returns import BUSINESS_DAY_RETURNS_CTE, business_day_returns

DEFAULT_CUTOFF = "2022-07-01"
DEFAULT_START = "2022-07-01"
DEFAULT_END = "2023-12-31"


def roster_unpack(roster: DataFrame) -> DataFrame:
    """Distinct (cohort, external_id) pairs with a non-null id, and the label split into its parts."""
    pairs = roster.where(F.col("external_id").isNotNull()).select("cohort", "external_id").distinct()
    return pairs.select("cohort", "external_id",
                        label_strategy(F.col("cohort")).alias("strategy"),
                        label_risk_level(F.col("cohort")).alias("risk_level"))


def cohort_size(roster: DataFrame) -> DataFrame:
    """Distinct non-null members per cohort label (0 for a label with only empty cells)."""
    return (roster.groupBy("cohort")
                  .agg(F.count_distinct("external_id").alias("member_count"))
                  .select("cohort", label_strategy(F.col("cohort")).alias("strategy"),
                          label_risk_level(F.col("cohort")).alias("risk_level"), "member_count"))


def id_links(portfolio: DataFrame) -> DataFrame:
    """Distinct non-null (external_id, portfolio_id) pairs; an external id may carry several portfolios."""
    return (portfolio.where(F.col("external_id").isNotNull())
                     .select("external_id", "portfolio_id").distinct())


def cohort_eligibility(roster: DataFrame, portfolio: DataFrame, twr: DataFrame,
                       cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Roster members whose first return row (any value, NULL included) is on or before ``cutoff``."""
    pairs = roster.where(F.col("external_id").isNotNull()).select("cohort", "external_id").distinct()
    linked = pairs.join(id_links(portfolio), "external_id")
    first = (twr.select("portfolio_id", "dt")
                .join(linked.select("portfolio_id"), "portfolio_id", "left_semi")
                .groupBy("portfolio_id").agg(F.min("dt").alias("first_dt")))
    per_member = linked.join(first, "portfolio_id").groupBy("cohort", "external_id").agg(
        F.min("first_dt").alias("first_dt"))
    return per_member.where(F.col("first_dt") <= date_lit(cutoff))


def eligible_once(roster: DataFrame, portfolio: DataFrame, twr: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The eligible roster, materialised once (``checkpoint``) because several branches of a report use it.

    It is roster-sized; without this each branch would rescan the return feed
    to find first observations.
    """
    ensure_checkpoint_dir(roster.sparkSession)
    return cohort_eligibility(roster, portfolio, twr, cutoff).checkpoint(eager=True)


def cohort_portfolios(eligible: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Distinct (cohort, portfolio_id) pairs of eligible members: each portfolio once per cohort."""
    return eligible.select("cohort", "external_id").join(id_links(portfolio), "external_id") \
                   .select("cohort", "portfolio_id").distinct()


def member_returns(eligible: DataFrame, portfolio: DataFrame, twr: DataFrame,
                   start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Business-day returns of eligible members' portfolios, one row per (cohort, portfolio, date)."""
    pairs = cohort_portfolios(eligible, portfolio)
    feed = twr.join(pairs.select("portfolio_id").distinct(), "portfolio_id", "left_semi")
    bdr = business_day_returns(feed, start, end)
    return bdr.join(pairs, "portfolio_id")


def fixed_cohort_returns(roster: DataFrame, portfolio: DataFrame, twr: DataFrame,
                         cutoff=DEFAULT_CUTOFF, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Equal-weighted mean business-day return per cohort and folded date."""
    eligible = eligible_once(roster, portfolio, twr, cutoff)
    return _cohort_means(member_returns(eligible, portfolio, twr, start, end))


def _cohort_means(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cohort", "dt").agg(F.avg("business_day_return").alias("avg_return"),
                                             F.count(F.lit(1)).alias("member_rows"))


def cohort_report(roster: DataFrame, portfolio: DataFrame, twr: DataFrame,
                  cutoff=DEFAULT_CUTOFF, start=DEFAULT_START, end=DEFAULT_END,
                  eligible: DataFrame | None = None) -> DataFrame:
    """Flagship long report: ``(dt, risk_level, avg_return, member_count, strategy)``.

    ``member_count`` is the cohort's eligible roster size, the same on every
    date; dates without a mean are absent.  ``eligible`` may be passed when the
    eligible roster was already computed (or read back from its file).
    """
    if eligible is None:
        eligible = eligible_once(roster, portfolio, twr, cutoff)
    means = _cohort_means(member_returns(eligible, portfolio, twr, start, end))
    sizes = eligible.groupBy("cohort").agg(F.count(F.lit(1)).alias("member_count"))
    joined = means.join(sizes, "cohort")
    return joined.select("dt", label_risk_level(F.col("cohort")).alias("risk_level"), "avg_return",
                         "member_count", label_strategy(F.col("cohort")).alias("strategy"))


def cohort_return_dispersion(roster, portfolio, twr, cutoff=DEFAULT_CUTOFF,
                             start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Member count, range and sample standard deviation of member returns per cohort and date."""
    eligible = eligible_once(roster, portfolio, twr, cutoff)
    r = F.col("business_day_return")
    return member_returns(eligible, portfolio, twr, start, end).groupBy("cohort", "dt").agg(
        F.count(F.lit(1)).alias("members"), F.min(r).alias("min_return"),
        F.max(r).alias("max_return"), F.stddev_samp(r).alias("stddev"))


def cohort_monthly_returns(daily_means: DataFrame) -> DataFrame:
    """Chain a cohort's daily means into calendar-month returns."""
    return (daily_means.groupBy("cohort", month_start(F.col("dt")).alias("month"))
                       .agg((F.product(1 + F.col("avg_return")) - 1).alias("monthly_return"),
                            F.count(F.lit(1)).alias("days")))


def cohort_return_index(daily_means: DataFrame, base: float = 100.0) -> DataFrame:
    """Cumulative index per cohort: ``base`` times the running product of ``1 + avg_return``."""
    w = Window.partitionBy("cohort").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    return daily_means.select("cohort", "dt",
                              (F.lit(base) * F.product(1 + F.col("avg_return")).over(w)).alias("index_value"))


def asset_weighted_cohort_returns(roster, portfolio, twr, nav, cutoff=DEFAULT_CUTOFF, start=DEFAULT_START,
                                  end=DEFAULT_END, eligible: DataFrame | None = None) -> DataFrame:
    """NAV-weighted and equal-weighted mean return per cohort and date.

    A portfolio's weight on date d is its NAV on the latest NAV date strictly
    before d.  The as-of lookup is a window over the union of return and NAV
    rows of each portfolio (return rows sort first on equal dates), not a range
    join, so it costs one shuffle by portfolio.
    """
    if eligible is None:
        eligible = eligible_once(roster, portfolio, twr, cutoff)
    pairs = cohort_portfolios(eligible, portfolio)
    pids = pairs.select("portfolio_id").distinct()
    bdr = business_day_returns(twr.join(pids, "portfolio_id", "left_semi"), start, end)
    navs = nav.select("portfolio_id", "dt", "nav").dropDuplicates(["portfolio_id", "dt"]) \
              .join(pids, "portfolio_id", "left_semi")
    if end is not None:
        navs = navs.where(F.col("dt") < date_lit(end))
    both = bdr.select("portfolio_id", "dt", "business_day_return",
                      F.lit(None).cast("struct<nav:decimal(18,2)>").alias("held"), F.lit(0).alias("_kind")) \
        .unionByName(navs.select("portfolio_id", "dt", F.lit(None).cast("double").alias("business_day_return"),
                                 F.struct(F.col("nav").cast("decimal(18,2)").alias("nav")).alias("held"),
                                 F.lit(1).alias("_kind")))
    w = Window.partitionBy("portfolio_id").orderBy("dt", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    weighted = both.select("portfolio_id", "dt", "business_day_return", "_kind",
                           F.last("held", ignorenulls=True).over(w)["nav"].alias("_w")).where(F.col("_kind") == 0)
    wt = F.when(F.col("_w") > 0, F.col("_w").cast("double"))
    rows = weighted.select("portfolio_id", "dt", "business_day_return", wt.alias("weight")).join(pairs, "portfolio_id")
    r = F.col("business_day_return")
    return rows.groupBy("cohort", "dt").agg(
        F.try_divide(F.sum(F.col("weight") * r), F.sum("weight")).alias("weighted_return"),
        F.avg(r).alias("equal_return"),
        F.count("weight").alias("weighted_members"))


def cohort_report_by_nav_weight(roster: DataFrame, portfolio: DataFrame, twr: DataFrame, nav: DataFrame,
                                cutoff=DEFAULT_CUTOFF, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The flagship report with the NAV-weighted mean beside the equal-weighted one."""
    eligible = eligible_once(roster, portfolio, twr, cutoff)
    means = asset_weighted_cohort_returns(roster, portfolio, twr, nav, cutoff, start, end, eligible)
    sizes = eligible.groupBy("cohort").agg(F.count("*").alias("member_count"))
    return means.join(sizes, "cohort").select(
        "dt", label_strategy(F.col("cohort")).alias("strategy"), label_risk_level(F.col("cohort")).alias("risk_level"),
        F.col("equal_return").alias("avg_return"), "weighted_return", "member_count")


def portfolio_cohorts(portfolio: DataFrame) -> DataFrame:
    """(portfolio_id, strategy, risk_level) of portfolios that have both attributes."""
    return (portfolio.where(F.col("strategy").isNotNull() & F.col("risk_level").isNotNull())
                     .select("portfolio_id", "strategy", "risk_level"))


def cohort_relative_performance(monthly: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Each portfolio's monthly return against its (strategy, risk level) group mean.

    The group mean is a partial aggregate joined back, rather than a window over
    the group, so a very large group never lands in one task.
    """
    rows = monthly.join(portfolio_cohorts(portfolio), "portfolio_id")
    means = rows.groupBy("strategy", "risk_level", "month").agg(
        F.avg("monthly_return").alias("cohort_mean"), F.count(F.lit(1)).alias("peers"))
    out = rows.join(means, ["strategy", "risk_level", "month"])
    return out.select("portfolio_id", "month", "strategy", "risk_level", "monthly_return", "cohort_mean",
                      (F.col("monthly_return") - F.col("cohort_mean")).alias("excess"), "peers")


def approx_cohort_return_quantiles(monthly: DataFrame, portfolio: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of monthly returns per (strategy, risk level, month).

    ``percentile_approx`` is a mergeable sketch (partial aggregation); with
    ``accuracy`` 10,000 its rank error is at most 0.01% of the group size.
    """
    rows = monthly.join(portfolio_cohorts(portfolio), "portfolio_id")
    q = F.percentile_approx("monthly_return", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("strategy", "risk_level", "month").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("strategy", "risk_level", "month", "n", F.col("_q")[0].alias("p25"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) with default parameters.
# ---------------------------------------------------------------------------

_LABEL_SPLIT = ("regexp_extract(cohort, '^(.*) (\\S*)$', 1) AS strategy, "
                "TRY_CAST(regexp_extract(cohort, '^(.*) (\\S*)$', 2) AS INTEGER) AS risk_level")

ROSTER_UNPACK_SQL = f"""
SELECT DISTINCT cohort, external_id, {_LABEL_SPLIT}
FROM roster WHERE external_id IS NOT NULL"""

COHORT_SIZE_SQL = f"""
SELECT cohort, {_LABEL_SPLIT}, count(DISTINCT external_id) AS member_count
FROM roster GROUP BY cohort"""

ELIGIBILITY_CTE = """
el_pairs AS (SELECT DISTINCT cohort, external_id FROM roster WHERE external_id IS NOT NULL),
el_links AS (SELECT DISTINCT external_id, portfolio_id FROM portfolio WHERE external_id IS NOT NULL),
el_first AS (
  SELECT p.cohort, p.external_id, min(t.dt) AS first_dt
  FROM el_pairs p JOIN el_links l USING (external_id) JOIN twr t ON t.portfolio_id = l.portfolio_id
  GROUP BY p.cohort, p.external_id
),
eligible AS (SELECT * FROM el_first WHERE first_dt <= DATE '2022-07-01')"""

COHORT_ELIGIBILITY_SQL = f"WITH {ELIGIBILITY_CTE}\nSELECT cohort, external_id, first_dt FROM eligible"

MEMBER_RETURNS_CTE = f"""{BUSINESS_DAY_RETURNS_CTE},
{ELIGIBILITY_CTE},
cp AS (SELECT DISTINCT e.cohort, l.portfolio_id FROM eligible e JOIN el_links l USING (external_id)),
mr AS (
  SELECT cp.cohort, b.portfolio_id, b.dt, b.business_day_return
  FROM bdr b JOIN cp USING (portfolio_id)
  WHERE b.dt BETWEEN DATE '2022-07-01' AND DATE '2023-12-31'
),
daily_means AS (
  SELECT cohort, dt, avg(business_day_return) AS avg_return, count(*) AS member_rows FROM mr GROUP BY cohort, dt
)"""

FIXED_COHORT_RETURNS_SQL = f"WITH {MEMBER_RETURNS_CTE}\nSELECT * FROM daily_means"

COHORT_REPORT_SQL = f"""WITH {MEMBER_RETURNS_CTE},
sizes AS (SELECT cohort, count(*) AS member_count FROM eligible GROUP BY cohort)
SELECT m.dt, TRY_CAST(regexp_extract(m.cohort, '^(.*) (\\S*)$', 2) AS INTEGER) AS risk_level,
       m.avg_return, s.member_count, regexp_extract(m.cohort, '^(.*) (\\S*)$', 1) AS strategy
FROM daily_means m JOIN sizes s USING (cohort)"""

COHORT_RETURN_DISPERSION_SQL = f"""WITH {MEMBER_RETURNS_CTE}
SELECT cohort, dt, count(*) AS members, min(business_day_return) AS min_return,
       max(business_day_return) AS max_return, stddev_samp(business_day_return) AS stddev
FROM mr GROUP BY cohort, dt"""

COHORT_MONTHLY_RETURNS_SQL = f"""WITH {MEMBER_RETURNS_CTE}
SELECT cohort, CAST(date_trunc('month', dt) AS DATE) AS month, product(1 + avg_return) - 1 AS monthly_return,
       count(*) AS days
FROM daily_means GROUP BY 1, 2"""

COHORT_RETURN_INDEX_SQL = f"""WITH {MEMBER_RETURNS_CTE}
SELECT a.cohort, a.dt, 100 * (SELECT product(1 + b.avg_return) FROM daily_means b
                               WHERE b.cohort = a.cohort AND b.dt <= a.dt) AS index_value
FROM daily_means a"""

ASSET_WEIGHTED_COHORT_RETURNS_SQL = f"""WITH {MEMBER_RETURNS_CTE},
navd AS (SELECT DISTINCT portfolio_id, dt, nav FROM nav),
w AS (
  SELECT mr.cohort, mr.portfolio_id, mr.dt, mr.business_day_return AS r,
         (SELECT n.nav FROM navd n WHERE n.portfolio_id = mr.portfolio_id AND n.dt < mr.dt
          ORDER BY n.dt DESC LIMIT 1) AS nav_before
  FROM mr
),
ww AS (SELECT *, CASE WHEN nav_before > 0 THEN CAST(nav_before AS DOUBLE) END AS weight FROM w)
SELECT cohort, dt, sum(weight * r) / sum(weight) AS weighted_return, avg(r) AS equal_return,
       count(weight) AS weighted_members
FROM ww GROUP BY cohort, dt"""

COHORT_REPORT_BY_NAV_WEIGHT_SQL = f"""WITH weighted AS ({ASSET_WEIGHTED_COHORT_RETURNS_SQL}), report AS ({COHORT_REPORT_SQL})
SELECT r.*, w.weighted_return
FROM report r JOIN weighted w ON w.dt = r.dt AND w.cohort = r.strategy || ' ' || r.risk_level"""

_MONTHLY_CTE = f"""{BUSINESS_DAY_RETURNS_CTE},
monthly AS (
  SELECT portfolio_id, CAST(date_trunc('month', dt) AS DATE) AS month,
         product(1 + business_day_return) - 1 AS monthly_return
  FROM bdr GROUP BY 1, 2
),
pc AS (SELECT DISTINCT portfolio_id, strategy, risk_level FROM portfolio
       WHERE strategy IS NOT NULL AND risk_level IS NOT NULL),
mc AS (SELECT m.*, pc.strategy, pc.risk_level FROM monthly m JOIN pc USING (portfolio_id))"""

COHORT_RELATIVE_PERFORMANCE_SQL = f"""WITH {_MONTHLY_CTE}
SELECT portfolio_id, month, strategy, risk_level, monthly_return,
       avg(monthly_return) OVER g AS cohort_mean,
       monthly_return - avg(monthly_return) OVER g AS excess,
       count(*) OVER g AS peers
FROM mc WINDOW g AS (PARTITION BY strategy, risk_level, month)"""

# Exact quantiles: the smallest value whose rank reaches p * n (1-based rank ceil(p * n)).
APPROX_COHORT_RETURN_QUANTILES_SQL = f"""WITH {_MONTHLY_CTE}
SELECT strategy, risk_level, month, count(*) AS n,
       list_sort(list(monthly_return))[CAST(greatest(ceil(0.25 * count(*)), 1) AS BIGINT)] AS p25,
       list_sort(list(monthly_return))[CAST(greatest(ceil(0.5 * count(*)), 1) AS BIGINT)] AS p50,
       list_sort(list(monthly_return))[CAST(greatest(ceil(0.75 * count(*)), 1) AS BIGINT)] AS p75
FROM mc GROUP BY 1, 2, 3"""
