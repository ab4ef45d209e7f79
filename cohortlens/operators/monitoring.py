"""Checks that clients or their advisers are told about: losses within a quarter, distance from the model portfolio."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import date_lit, fold_weekend, quarter_start
from .allocations import model_followers
from .returns import TRADING_DAYS

LOSS_LEVELS = tuple(range(10, 100, 10))


def _usable(twr: DataFrame) -> DataFrame:
    """Cumulative returns that can be compounded, each portfolio and day once."""
    value = F.col("twr")
    return twr.where(value.isNotNull() & ~F.isnan(value) & (value > -1)).select("portfolio_id", "dt", "twr") \
        .dropDuplicates(["portfolio_id", "dt"])


def loss_threshold_notices(twr: DataFrame, levels: Iterable[int] = LOSS_LEVELS) -> DataFrame:
    """First day of each quarter on which a portfolio has lost 10 %, 20 %... since the quarter began.

    The quarter opens with the last value before it, however old, or with a new
    portfolio's first one. One window per portfolio finds it; no series is joined to itself.
    """
    series = Window.partitionBy("portfolio_id").orderBy("dt")
    quarter = quarter_start(F.col("dt"))
    before = _usable(twr).select("*", quarter.alias("quarter_start"), F.lag("twr").over(series).alias("before"),
                                 F.lag(quarter).over(series).alias("quarter_before"))
    opens = ~F.col("quarter_start").eqNullSafe(F.col("quarter_before"))
    opening = F.last(F.when(opens, F.coalesce("before", "twr")), ignorenulls=True).over(series)
    losses = before.select("portfolio_id", "quarter_start", "dt",
                           (1 - (1 + F.col("twr")) / (1 + opening)).alias("loss"))
    reached = F.filter(F.array(*map(F.lit, levels)), lambda level: F.col("loss") >= level / 100)
    return (losses.where(F.col("loss") >= min(levels) / 100)
            .select("*", F.explode(reached).alias("level_percent"))
            .groupBy("portfolio_id", "quarter_start", "level_percent")
            .agg(F.min(F.struct("dt", "loss")).alias("first"))
            .select("portfolio_id", "quarter_start", "level_percent", F.col("first.dt").alias("notice_dt"), "first.loss"))


def model_portfolio_tracking(twr: DataFrame, portfolio: DataFrame, id_label: DataFrame, start="2023-01-01",
                             end="2023-12-31") -> DataFrame:
    """Return of each portfolio and of its model over the dates that both have, and the tracking error.

    Weekend values count as the Friday's before, which takes the latest. The tracking error
    is the annualised deviation of the differences from one common date to the next.
    """
    near = _usable(twr.where(F.col("dt").between(date_lit(start), F.date_add(date_lit(end), 2))))
    values = near.groupBy("portfolio_id", fold_weekend(F.col("dt")).alias("day")).agg(
        (1 + F.max_by("twr", "dt")).alias("grown")).where(F.col("day").between(date_lit(start), date_lit(end)))
    followers = model_followers(portfolio, id_label)
    models = values.join(followers.select(F.col("model_id").alias("portfolio_id")).distinct(), "portfolio_id").select(
        F.col("portfolio_id").alias("model_id"), "day", F.col("grown").alias("model_grown"))
    series = Window.partitionBy("portfolio_id").orderBy("day")

    def step(grown: str) -> Column:
        return F.col(grown) / F.lag(grown).over(series)

    both = values.join(followers, "portfolio_id").join(models, ["model_id", "day"]).select(
        "*", (step("grown") - step("model_grown")).alias("apart"))
    ends = both.groupBy("portfolio_id", "model_id").agg(
        F.count(F.lit(1)).alias("days"), F.min(F.struct("day", "grown", "model_grown")).alias("first"),
        F.max(F.struct("day", "grown", "model_grown")).alias("last"),
        (F.stddev_samp("apart") * math.sqrt(TRADING_DAYS)).alias("tracking_error")).where("days > 1")
    own, model = (F.col(f"last.{c}") / F.col(f"first.{c}") - 1 for c in ("grown", "model_grown"))
    return ends.select("portfolio_id", "model_id", "days", own.alias("portfolio_return"), model.alias("model_return"),
                       (own - model).alias("difference"), "tracking_error")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) with default parameters.
# ---------------------------------------------------------------------------

_USABLE = "SELECT DISTINCT portfolio_id, dt, twr FROM twr WHERE twr IS NOT NULL AND NOT isnan(twr) AND twr > -1"

LOSS_THRESHOLD_NOTICES_SQL = f"""
WITH u AS ({_USABLE}),
quarters AS (SELECT portfolio_id, date_trunc('quarter', dt) AS q, arg_min(twr, dt) AS first_value,
                    arg_max(twr, dt) AS last_value FROM u GROUP BY 1, 2),
openings AS (SELECT portfolio_id, q, coalesce(lag(last_value) OVER (PARTITION BY portfolio_id ORDER BY q),
                                              first_value) AS opening FROM quarters),
losses AS (SELECT u.portfolio_id, o.q, u.dt, 1 - (1 + u.twr) / (1 + o.opening) AS loss
           FROM u JOIN openings o ON o.portfolio_id = u.portfolio_id AND o.q = date_trunc('quarter', u.dt))
SELECT portfolio_id, CAST(q AS DATE) AS quarter_start, CAST(10 * level AS INT) AS level_percent, min(dt) AS notice_dt,
       arg_min(loss, dt) AS loss
FROM losses JOIN range(1, 10) levels(level) ON loss >= 10 * level / 100.0
GROUP BY 1, 2, 3"""

MODEL_PORTFOLIO_TRACKING_SQL = f"""
WITH v AS (SELECT portfolio_id, dt - greatest(isodow(dt) - 5, 0)::INT AS day, 1 + arg_max(twr, dt) AS g
           FROM ({_USABLE}) GROUP BY 1, 2),
pairs AS (SELECT DISTINCT p.portfolio_id, l.id_value AS model_id FROM portfolio p JOIN id_label l
          ON l.id_kind = 'portfolio_id' AND l.label = 'Model ' || p.strategy || ' ' || p.risk_level
          AND l.id_value <> p.portfolio_id),
common AS (SELECT p.portfolio_id, p.model_id, a.day, a.g AS own, b.g AS model,
                  a.g / lag(a.g) OVER w - b.g / lag(b.g) OVER w AS apart
           FROM pairs p JOIN v a ON a.portfolio_id = p.portfolio_id
           JOIN v b ON b.portfolio_id = p.model_id AND b.day = a.day
           WHERE a.day BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
           WINDOW w AS (PARTITION BY p.portfolio_id ORDER BY a.day))
SELECT portfolio_id, model_id, count(*) AS days, arg_max(own, day) / arg_min(own, day) - 1 AS portfolio_return,
       arg_max(model, day) / arg_min(model, day) - 1 AS model_return, portfolio_return - model_return AS difference,
       stddev_samp(apart) * sqrt(252) AS tracking_error
FROM common GROUP BY 1, 2 HAVING count(*) > 1"""
