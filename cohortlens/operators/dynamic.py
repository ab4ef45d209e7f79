"""Dynamic cohorts: members are listed per cohort and day in separate files.

Membership rows carry their cell (strategy, risk level, date) as columns, so all
cells are computed by one aggregate instead of one pass per cell.  The output
grid (every cohort x calendar day) is generated from parameters, so its size
is known before the plan runs; aggregates are reduced to the grid's cohorts first.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_lit, day_count
from ..functions.labels import (RISK_LEVELS, STRATEGIES, member_file_date, member_file_risk_level,
                                member_file_strategy)
from ..functions.predicates import min_nav as min_nav_ok
from .cohorts import id_links

DEFAULT_START = "2022-07-01"
DEFAULT_END = "2023-10-31"
DEFAULT_MIN_NAV = 40000

COUNTS = ("members", "joined", "departed")


def parse_member_rows(member_list: DataFrame) -> DataFrame:
    """Add strategy, risk_level and dt parsed from ``file_name`` (NULL when the name does not parse)."""
    fn = F.col("file_name")
    return member_list.select("*", member_file_strategy(fn).alias("strategy"),
                              member_file_risk_level(fn).alias("risk_level"),
                              member_file_date(fn).alias("dt"))


def _parsed(c=None):
    return F.col("strategy").isNotNull() & F.col("risk_level").isNotNull() & F.col("dt").isNotNull()


def membership_load(member_list: DataFrame) -> DataFrame:
    """Distinct dated membership rows ``(strategy, risk_level, dt, external_id)``.

    Rows whose file name does not parse, and null or empty ids, are left out;
    ids are kept exactly as listed.
    """
    return membership_from_parsed(parse_member_rows(member_list))


def membership_from_parsed(parsed: DataFrame) -> DataFrame:
    """``membership_load`` for rows already passed through ``parse_member_rows``."""
    ok = parsed.where(_parsed() & F.col("external_id").isNotNull() & (F.col("external_id") != ""))
    return ok.select("strategy", "risk_level", "dt", "external_id").distinct()


def membership_quarantine(member_list: DataFrame) -> DataFrame:
    """Rows whose file name does not parse, with the reason."""
    return quarantine_from_parsed(parse_member_rows(member_list))


def quarantine_from_parsed(parsed: DataFrame) -> DataFrame:
    """``membership_quarantine`` for rows already passed through ``parse_member_rows``."""
    return parsed.where(~_parsed()).select("file_name", "external_id",
                                           F.lit("unparsable file name").alias("reason"))


def cohort_grid(spark: SparkSession, start, end, strategies=STRATEGIES, risk_levels=RISK_LEVELS) -> DataFrame:
    """Every (strategy, risk_level, dt) for the cohorts and the inclusive day range."""
    cohorts = spark.createDataFrame([(s, int(r)) for s in strategies for r in risk_levels],
                                    "strategy string, risk_level int")
    if day_count(start, end) == 0:
        return cohorts.select("strategy", "risk_level", F.lit(None).cast("date").alias("dt")).where(F.lit(False))
    days = F.sequence(date_lit(start), date_lit(end), F.expr("INTERVAL 1 DAY"))
    return cohorts.select("strategy", "risk_level", F.explode(days).alias("dt"))


def _onto_grid(grid: DataFrame, cells: DataFrame) -> DataFrame:
    return grid.join(cells, ["strategy", "risk_level", "dt"], "left")


def _in_grid(df: DataFrame, strategies, risk_levels) -> DataFrame:
    return df.where(F.col("strategy").isin(list(strategies)) & F.col("risk_level").isin([int(r) for r in risk_levels]))


def cohort_slices(membership: DataFrame, daily_return: DataFrame, nav: DataFrame, portfolio: DataFrame,
                  start=DEFAULT_START, end=DEFAULT_END, min_nav=DEFAULT_MIN_NAV,
                  strategies=STRATEGIES, risk_levels=RISK_LEVELS) -> DataFrame:
    """The rows behind every dynamic cohort-day mean.

    One row per cell and portfolio listed in it (through its external id) that
    has a daily-return row and a NAV of at least ``min_nav`` that day.  Both
    feeds are joined on (portfolio_id, dt), so they shuffle once on that key.
    """
    s, e = date_lit(start), date_lit(end)
    cells = _in_grid(membership.where(F.col("dt").between(s, e)), strategies, risk_levels)
    listed = cells.join(id_links(portfolio), "external_id").select(
        "strategy", "risk_level", "dt", "portfolio_id", "external_id")
    rets = daily_return.where(F.col("dt").between(s, e)).dropDuplicates(["portfolio_id", "dt"])
    navs = (nav.where(F.col("dt").between(s, e) & min_nav_ok(F.col("nav"), min_nav, inclusive=True))
               .select("portfolio_id", "dt", "nav").dropDuplicates(["portfolio_id", "dt"]))
    rows = listed.join(rets, ["portfolio_id", "dt"]).join(navs, ["portfolio_id", "dt"])
    return rows.select("strategy", "risk_level", "dt", "portfolio_id", "external_id", "daily_return", "nav")


def dynamic_cohort_returns(spark: SparkSession, membership: DataFrame, daily_return: DataFrame, nav: DataFrame,
                           portfolio: DataFrame, start=DEFAULT_START, end=DEFAULT_END, min_nav=DEFAULT_MIN_NAV,
                           strategies=STRATEGIES, risk_levels=RISK_LEVELS,
                           slices: DataFrame | None = None) -> DataFrame:
    """Mean daily return and row count for every cohort and day of the range, empty cells included."""
    if slices is None:
        slices = cohort_slices(membership, daily_return, nav, portfolio, start, end, min_nav,
                               strategies, risk_levels)
    cells = slices.groupBy("strategy", "risk_level", "dt").agg(
        F.avg("daily_return").alias("avg_return"), F.count(F.lit(1)).alias("row_count"))
    grid = cohort_grid(spark, start, end, strategies, risk_levels)
    out = _onto_grid(grid, cells)
    return out.select("dt", "strategy", "risk_level", "avg_return",
                      F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"))


def member_universe(member_list: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct listed external ids in a date range, with the number of files listing them and first/last dates."""
    parsed = parse_member_rows(member_list)
    rows = parsed.where(_parsed() & F.col("dt").between(date_lit(start), date_lit(end))
                        & F.col("external_id").isNotNull() & (F.col("external_id") != ""))
    return rows.groupBy("external_id").agg(F.count_distinct("file_name").alias("files"),
                                           F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))


def cohort_membership_changes(spark: SparkSession, member_list: DataFrame,
                              strategies=STRATEGIES, risk_levels=RISK_LEVELS) -> DataFrame:
    """Members, joiners and leavers of every cohort from one calendar day to the next.

    Each membership row is also emitted on the following day as "was a member
    yesterday"; one aggregate per (cell, id) then one per cell gives all three
    counts without a self-join.  Days run from the day after the earliest list
    date to the latest, lists without an id included.
    """
    parsed = parse_member_rows(member_list)
    rows = _in_grid(membership_from_parsed(parsed), strategies, risk_levels).select("strategy", "risk_level", "dt", "external_id")
    bounds = parsed.where(_parsed()).agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return cohort_grid(spark, "2000-01-02", "2000-01-01", strategies, risk_levels).select(
            "strategy", "risk_level", "dt", *[F.lit(0).cast("long").alias(c) for c in COUNTS])
    lo, hi = bounds["lo"] + _dt.timedelta(days=1), bounds["hi"]
    today = rows.select("strategy", "risk_level", "dt", "external_id", F.lit(1).alias("now"), F.lit(0).alias("before"))
    shifted = rows.select("strategy", "risk_level", F.date_add("dt", 1).alias("dt"), "external_id",
                          F.lit(0).alias("now"), F.lit(1).alias("before"))
    both = today.unionByName(shifted).where(F.col("dt").between(date_lit(lo), date_lit(hi)))
    per_id = both.groupBy("strategy", "risk_level", "dt", "external_id").agg(
        F.max("now").alias("now"), F.max("before").alias("before"))
    cells = per_id.groupBy("strategy", "risk_level", "dt").agg(
        F.sum("now").alias("members"),
        F.sum(F.when((F.col("now") == 1) & (F.col("before") == 0), 1).otherwise(0)).alias("joined"),
        F.sum(F.when((F.col("now") == 0) & (F.col("before") == 1), 1).otherwise(0)).alias("departed"))
    grid = cohort_grid(spark, lo, hi, strategies, risk_levels)
    out = _onto_grid(grid, cells)
    return out.select("strategy", "risk_level", "dt",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTS])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) with default parameters.
# ---------------------------------------------------------------------------

MEMBERSHIP_CTE = r"""
ml_parsed AS (
  SELECT external_id,
         regexp_extract(file_name, '^members_(.+)_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS s,
         regexp_extract(file_name, '^members_(.+)_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 2) AS r,
         regexp_extract(file_name, '^members_(.+)_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 3) AS d
  FROM member_list
),
membership AS (
  SELECT DISTINCT s AS strategy, TRY_CAST(r AS INTEGER) AS risk_level, TRY_CAST(d AS DATE) AS dt, external_id
  FROM ml_parsed
  WHERE s <> '' AND TRY_CAST(r AS INTEGER) IS NOT NULL AND TRY_CAST(d AS DATE) IS NOT NULL
    AND external_id IS NOT NULL AND external_id <> ''
)"""

MEMBERSHIP_LOAD_SQL = f"WITH {MEMBERSHIP_CTE}\nSELECT * FROM membership"

MEMBER_UNIVERSE_SQL = r"""
WITH p AS (
  SELECT file_name, external_id,
         TRY_CAST(regexp_extract(file_name, '^members_(.+)_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 3) AS DATE) AS dt
  FROM member_list
  WHERE regexp_matches(file_name, '^members_(.+)_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$')
)
SELECT external_id, count(DISTINCT file_name) AS files, min(dt) AS first_dt, max(dt) AS last_dt
FROM p WHERE dt BETWEEN DATE '2022-07-01' AND DATE '2023-10-31' AND external_id IS NOT NULL AND external_id <> ''
GROUP BY external_id"""

_GRID = """
grid AS (
  SELECT s.strategy, r.risk_level, CAST(d.dt AS DATE) AS dt
  FROM (VALUES ('Core'), ('Core Plus'), ('Active')) s(strategy),
       (SELECT CAST(x AS INTEGER) AS risk_level FROM range(10, 101, 10) t(x)) r,
       (SELECT unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)) AS dt) d
)"""

SLICES_CTE = f"""{MEMBERSHIP_CTE},
slices AS (
  SELECT DISTINCT m.strategy, m.risk_level, m.dt, p.portfolio_id, m.external_id, d.daily_return, n.nav
  FROM membership m
  JOIN (SELECT DISTINCT portfolio_id, external_id FROM portfolio WHERE external_id IS NOT NULL) p
    ON p.external_id = m.external_id
  JOIN (SELECT DISTINCT portfolio_id, dt, CASE WHEN isnan(daily_return) THEN NULL ELSE daily_return END AS daily_return
        FROM daily_return) d ON d.portfolio_id = p.portfolio_id AND d.dt = m.dt
  JOIN (SELECT DISTINCT portfolio_id, dt, nav FROM nav) n ON n.portfolio_id = p.portfolio_id AND n.dt = m.dt
  WHERE m.dt BETWEEN DATE '2022-07-01' AND DATE '2023-10-31' AND n.nav >= 40000
    AND m.strategy IN ('Core', 'Core Plus', 'Active') AND m.risk_level BETWEEN 10 AND 100 AND m.risk_level % 10 = 0
)"""

COHORT_SLICES_SQL = f"WITH {SLICES_CTE}\nSELECT * FROM slices"

DYNAMIC_COHORT_RETURNS_SQL = f"""WITH {SLICES_CTE},
{_GRID.format(start='2022-07-01', end='2023-10-31')}
SELECT g.dt, g.strategy, g.risk_level, avg(s.daily_return) AS avg_return, count(s.portfolio_id) AS row_count
FROM grid g LEFT JOIN slices s ON s.strategy = g.strategy AND s.risk_level = g.risk_level AND s.dt = g.dt
GROUP BY g.dt, g.strategy, g.risk_level"""

COHORT_MEMBERSHIP_CHANGES_SQL = f"""WITH {MEMBERSHIP_CTE},
b AS (SELECT min(TRY_CAST(d AS DATE)) + 1 AS lo, max(TRY_CAST(d AS DATE)) AS hi FROM ml_parsed
      WHERE s <> '' AND TRY_CAST(r AS INTEGER) IS NOT NULL),
grid AS (
  SELECT s.strategy, r.risk_level, CAST(d.dt AS DATE) AS dt
  FROM (VALUES ('Core'), ('Core Plus'), ('Active')) s(strategy),
       (SELECT CAST(x AS INTEGER) AS risk_level FROM range(10, 101, 10) t(x)) r,
       (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS dt FROM b) d
)
SELECT g.strategy, g.risk_level, g.dt,
       (SELECT count(*) FROM membership m WHERE m.strategy = g.strategy AND m.risk_level = g.risk_level
          AND m.dt = g.dt) AS members,
       (SELECT count(*) FROM membership m WHERE m.strategy = g.strategy AND m.risk_level = g.risk_level
          AND m.dt = g.dt AND NOT EXISTS (SELECT 1 FROM membership y WHERE y.strategy = m.strategy
          AND y.risk_level = m.risk_level AND y.dt = m.dt - 1 AND y.external_id = m.external_id)) AS joined,
       (SELECT count(*) FROM membership y WHERE y.strategy = g.strategy AND y.risk_level = g.risk_level
          AND y.dt = g.dt - 1 AND NOT EXISTS (SELECT 1 FROM membership m WHERE m.strategy = y.strategy
          AND m.risk_level = y.risk_level AND m.dt = y.dt + 1 AND m.external_id = y.external_id)) AS departed
FROM grid g"""
