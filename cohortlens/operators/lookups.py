"""Lookups by portfolio or external id, id translation and aligned NAV matrices.

Label lists come from analysts (``id_label``) and are small, fixed lookup lists;
the tables they are joined with are read whole and filtered by semi-joins, so
the work grows with the NAV and portfolio tables, not with the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import predicates
from ..functions.dates import date_lit
from .returns import _ids_filter

PORTFOLIO_COLUMNS = ["portfolio_id", "external_id", "account_id", "bank_number", "state", "strategy", "risk_level",
                     "product_line", "created_dt", "current_nav"]


def portfolio_info(portfolio: DataFrame, ids=None) -> DataFrame:
    """All attributes of the given portfolios, one row per portfolio_id."""
    return _ids_filter(portfolio, ids).select(*PORTFOLIO_COLUMNS).dropDuplicates(["portfolio_id"])


def labels_of_kind(id_label: DataFrame, kind: str) -> DataFrame:
    return id_label.where(F.col("id_kind") == kind).select("label", "id_value")


def external_to_internal_id(labels: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Translate labelled external ids; the smallest matching portfolio_id wins, misses drop.

    ``labels`` has columns (label, id_value).
    """
    links = portfolio.where(F.col("external_id").isNotNull()).select("external_id", "portfolio_id")
    hits = labels.join(links, labels["id_value"] == links["external_id"])
    return hits.groupBy("label").agg(F.first("id_value").alias("external_id"),
                                     F.min("portfolio_id").alias("portfolio_id"))


def internal_to_external_id(labels: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Translate labelled portfolio ids; a matched portfolio without external id keeps a NULL."""
    hits = labels.join(portfolio.select("portfolio_id", "external_id"),
                       labels["id_value"] == portfolio["portfolio_id"])
    return hits.groupBy("label").agg(F.first("id_value").alias("portfolio_id"),
                                     F.min("external_id").alias("external_id"))


def nav_by_label(label_ids: DataFrame, nav: DataFrame) -> DataFrame:
    """Long NAV series ``(label, portfolio_id, dt, nav)`` for (label, portfolio_id) pairs."""
    rows = nav.select("portfolio_id", "dt", "nav").join(label_ids.select("label", "portfolio_id"), "portfolio_id")
    return rows.dropDuplicates(["label", "dt"]).select("label", "portfolio_id", "dt", "nav")


def nav_matrix(label_ids: DataFrame, nav: DataFrame, labels: list[str]) -> DataFrame:
    """NAV of labelled portfolios aligned on the union of their dates, as the long form of the matrix.

    The matrix is built as a date x label pivot on the label list (the
    analyst's short list, passed in) and unpivoted again, so a label with no NAV
    rows still gets a NULL cell on every date, without a cross join.
    """
    if not labels:
        return nav.sparkSession.createDataFrame([], "dt date, label string, nav decimal(18,2)")
    series = nav_by_label(label_ids, nav)
    wide = series.groupBy("dt").pivot("label", labels).agg(F.first("nav"))
    cols = [F.col(f"`{name}`") for name in labels]
    long = wide.unpivot(["dt"], cols, "label", "nav")
    return long.select("dt", "label", F.col("nav").cast("decimal(18,2)").alias("nav"))


def nav_latest_asof(nav: DataFrame, as_of="2023-12-31") -> DataFrame:
    """Latest NAV on or before ``as_of`` per portfolio, with its age in days."""
    d = date_lit(as_of)
    latest = nav.where(F.col("dt") <= d).groupBy("portfolio_id").agg(
        F.max(F.struct("dt", "nav")).alias("_l"))
    return latest.select("portfolio_id", F.col("_l.dt").alias("nav_dt"), F.col("_l.nav").alias("nav"),
                         F.datediff(d, F.col("_l.dt")).alias("age_days"))


def eligible_returns(twr: DataFrame, nav: DataFrame, portfolio: DataFrame, min_nav=40000, state="Invested",
                     min_age_days: int = 7) -> DataFrame:
    """Return rows with a value, a same-day NAV above ``min_nav`` and an invested, seasoned portfolio."""
    rows = (twr.where(F.col("twr").isNotNull()).select("portfolio_id", "dt", "twr")
               .dropDuplicates(["portfolio_id", "dt"]))
    navs = (nav.where(predicates.min_nav(F.col("nav"), min_nav, inclusive=False))
               .select("portfolio_id", "dt", "nav").dropDuplicates(["portfolio_id", "dt"]))
    pf = portfolio.where(F.col("state") == state).select("portfolio_id", "bank_number", "state", "risk_level",
                                                         "strategy", "created_dt", "external_id")
    out = rows.join(navs, ["portfolio_id", "dt"]).join(pf, "portfolio_id")
    out = out.where(predicates.seasoned(F.col("created_dt"), F.col("dt"), min_age_days))
    return out.select("portfolio_id", "dt", "twr", "nav", "bank_number", "state", "risk_level", "strategy",
                      "created_dt", "external_id")


def first_rows(df: DataFrame, n: int = 1000, order=("portfolio_id", "dt")) -> DataFrame:
    """A repeatable first page: ordered by ``order`` then limited (top-k per task, then merged)."""
    return df.orderBy(*order).limit(n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

PORTFOLIO_INFO_SQL = "SELECT DISTINCT * FROM portfolio"

EXTERNAL_TO_INTERNAL_ID_SQL = """
SELECT l.label, min(l.id_value) AS external_id, min(p.portfolio_id) AS portfolio_id
FROM id_label l JOIN portfolio p ON p.external_id = l.id_value
WHERE l.id_kind = 'external_id' GROUP BY l.label"""

INTERNAL_TO_EXTERNAL_ID_SQL = """
SELECT l.label, min(l.id_value) AS portfolio_id, min(p.external_id) AS external_id
FROM id_label l JOIN portfolio p ON p.portfolio_id = l.id_value
WHERE l.id_kind = 'portfolio_id' GROUP BY l.label"""

NAV_BY_EXTERNAL_ID_SQL = f"""
WITH tr AS ({EXTERNAL_TO_INTERNAL_ID_SQL})
SELECT DISTINCT tr.label, tr.portfolio_id, n.dt, n.nav FROM tr JOIN nav n USING (portfolio_id)"""

_MATRIX = """
series AS (SELECT DISTINCT lp.label, n.dt, n.nav FROM lp JOIN nav n ON n.portfolio_id = lp.portfolio_id),
dates AS (SELECT DISTINCT dt FROM series)
SELECT d.dt, lp.label, s.nav
FROM lp, dates d LEFT JOIN series s ON s.label = lp.label AND s.dt = d.dt"""

NAV_MATRIX_SQL = f"""
WITH lp AS (SELECT label, id_value AS portfolio_id FROM id_label WHERE id_kind = 'portfolio_id'),
{_MATRIX}"""

NAV_MATRIX_BY_EXTERNAL_ID_SQL = f"""
WITH lp AS (SELECT label, portfolio_id FROM ({EXTERNAL_TO_INTERNAL_ID_SQL}) tr),
{_MATRIX}"""

NAV_LATEST_ASOF_SQL = """
SELECT portfolio_id, arg_max(dt, dt) AS nav_dt, arg_max(nav, dt) AS nav,
       CAST(DATE '2023-12-31' - max(dt) AS INTEGER) AS age_days
FROM nav WHERE dt <= DATE '2023-12-31' GROUP BY portfolio_id"""

ELIGIBLE_RETURNS_SQL = """
SELECT DISTINCT t.portfolio_id, t.dt, t.twr, n.nav, p.bank_number, p.state, p.risk_level, p.strategy, p.created_dt,
       p.external_id
FROM twr t
JOIN nav n ON n.portfolio_id = t.portfolio_id AND n.dt = t.dt
JOIN portfolio p ON p.portfolio_id = t.portfolio_id
WHERE t.twr IS NOT NULL AND NOT isnan(t.twr) AND n.nav > 40000 AND p.state = 'Invested'
  AND p.created_dt < t.dt - 7"""

ELIGIBLE_RETURNS_SAMPLE_SQL = ELIGIBLE_RETURNS_SQL + "\nORDER BY 1, 2 LIMIT 1000"
