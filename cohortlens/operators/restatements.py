"""Published cohort returns that late return data would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import date_lit, fold_weekend, month_start, utc_day
from ..functions.predicates import in_date_range, positive_growth
from .cohorts import (DEFAULT_CUTOFF, DEFAULT_END, DEFAULT_START, MEMBER_RETURNS_CTE, fixed_cohort_returns,
                      id_links)


def published_cohort_returns(roster: DataFrame, portfolio: DataFrame, twr: DataFrame, cutoff=DEFAULT_CUTOFF,
                             start=DEFAULT_START, end=DEFAULT_END, published_on: int = 12) -> DataFrame:
    """Each month's cohort returns as they were on day ``published_on`` of the month after, at 00:00 UTC.

    Only return rows loaded by then count, for eligibility and previous values as
    well. Every row gets ``seen``, the first month whose publication it was in time
    for. Within a month, a row's previous value is the row before it that was in time.
    For the first row of a month, it is the latest earlier one seen by then: such rows
    enter the window once, ahead of the first month they can serve. So all months come
    from one pass, not from one reading of the feed per month.
    """
    rows = twr.groupBy("portfolio_id", "dt").agg(F.first("twr").alias("twr"), F.min("loaded_ts").alias("loaded_ts"))
    rows = rows.select("portfolio_id", "dt", "twr", month_start(fold_weekend(F.col("dt"))).alias("month"),
                       month_start(F.date_sub(utc_day(F.col("loaded_ts")), published_on - 1)).alias("seen"))
    pairs = roster.where(F.col("external_id").isNotNull()).select("cohort", "external_id").distinct()
    links = id_links(portfolio)
    members = pairs.join(links, "external_id")
    eligible = rows.where(F.col("dt") <= date_lit(cutoff)).groupBy("portfolio_id").agg(F.min("seen").alias("since"))
    by_member = members.join(eligible, "portfolio_id").groupBy("cohort", "external_id").agg(F.min("since").alias("since"))
    by_portfolio = by_member.join(links, "external_id").groupBy("cohort", "portfolio_id").agg(F.min("since").alias("since"))

    rows = rows.join(members.select("portfolio_id"), "portfolio_id", "left_semi")
    own = rows.where(F.col("seen") <= F.col("month")).select("*", F.lit(True).alias("own"))
    earlier = rows.withColumn("month", F.greatest(F.add_months("month", 1), "seen")).withColumn("own", F.lit(False))
    order = Window.partitionBy("portfolio_id").orderBy("month", "own", "dt")
    before = F.lag(F.struct("month", "own", "twr")).over(order)
    carried = F.max(F.when(~F.col("own"), F.struct("dt", "twr"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    lagged = own.unionByName(earlier).select("*", before.alias("before"), carried.alias("carried")).where("own")
    in_month = F.col("before.own") & (F.col("before.month") == F.col("month"))
    previous = F.when(in_month, F.col("before.twr")).when(F.col("carried").isNull(), 0.0).otherwise(F.col("carried.twr"))
    grown = lagged.withColumn("previous", previous).where(positive_growth(F.col("twr"), F.col("previous")))
    returns = grown.groupBy("portfolio_id", "month", fold_weekend(F.col("dt")).alias("dt")).agg(
        (F.product((1 + F.col("twr")) / (1 + F.col("previous"))) - 1).alias("business_day_return"))
    return returns.where(in_date_range(F.col("dt"), start, end)).join(by_portfolio, "portfolio_id") \
        .where(F.col("since") <= F.col("month")).groupBy("cohort", "dt").agg(
            F.avg("business_day_return").alias("avg_return"), F.count("*").alias("member_rows"))


def cohort_restatement_audit(roster: DataFrame, portfolio: DataFrame, twr: DataFrame, cutoff=DEFAULT_CUTOFF,
                             start=DEFAULT_START, end=DEFAULT_END, published_on: int = 12,
                             tolerance: float = 1e-9) -> DataFrame:
    """Published beside current mean return per cohort and date, ``restated`` where they differ.

    A side without a mean has a NULL return and 0 members, and counts as a difference.
    """
    published = published_cohort_returns(roster, portfolio, twr, cutoff, start, end, published_on).select(
        "cohort", "dt", F.col("avg_return").alias("published_return"), F.col("member_rows").alias("published_members"))
    current = fixed_cohort_returns(roster, portfolio, twr, cutoff, start, end).select(
        "cohort", "dt", F.col("avg_return").alias("current_return"), F.col("member_rows").alias("current_members"))
    same = F.abs(F.col("published_return") - F.col("current_return")) <= tolerance
    return published.join(current, ["cohort", "dt"], "full").select(
        "cohort", "dt", "published_return", "current_return",
        F.coalesce("published_members", F.lit(0)).alias("published_members"),
        F.coalesce("current_members", F.lit(0)).alias("current_members"),
        (~F.coalesce(same, F.lit(False))).alias("restated"))


# Reference SQL (DuckDB) with default parameters: every month's report computed again from what was loaded by then.
COHORT_RESTATEMENT_AUDIT_SQL = f"""WITH {MEMBER_RETURNS_CTE},
months AS (SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH + INTERVAL 11 DAY AS moment
           FROM range(TIMESTAMP '2022-07-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH) r(m)),
known AS (SELECT DISTINCT month, portfolio_id, dt, CASE WHEN isnan(twr) THEN NULL ELSE twr END AS twr
          FROM twr JOIN months ON loaded_ts < moment),
lagged AS (SELECT *, lag(twr, 1, 0.0) OVER (PARTITION BY month, portfolio_id ORDER BY dt) AS prev FROM known),
folded AS (SELECT month, portfolio_id, (1 + twr) / (1 + prev) AS growth,
                  CAST(dt - CAST(greatest(isodow(dt) - 5, 0) AS INTEGER) AS DATE) AS dt
           FROM lagged WHERE twr > -1 AND prev > -1),
daily AS (SELECT month, portfolio_id, dt, product(growth) - 1 AS r FROM folded
          WHERE date_trunc('month', dt) = month GROUP BY 1, 2, 3),
then_eligible AS (SELECT DISTINCT month, cohort, external_id FROM el_pairs JOIN el_links USING (external_id)
                  JOIN known USING (portfolio_id) WHERE dt <= DATE '2022-07-01'),
then_pairs AS (SELECT DISTINCT month, cohort, portfolio_id FROM then_eligible JOIN el_links USING (external_id)),
published AS (SELECT cohort, dt, avg(r) AS avg_return, count(*) AS n FROM daily JOIN then_pairs USING (month, portfolio_id)
              GROUP BY 1, 2)
SELECT cohort, dt, p.avg_return AS published_return, c.avg_return AS current_return,
       coalesce(p.n, 0) AS published_members, coalesce(c.member_rows, 0) AS current_members,
       coalesce(abs(p.avg_return - c.avg_return) > 1e-9, true) AS restated
FROM published p FULL JOIN daily_means c USING (cohort, dt)"""
