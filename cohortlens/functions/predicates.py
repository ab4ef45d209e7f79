"""Row predicates and output casts shared by the reports.

Each returns a Column, so callers combine them in one ``where`` that Catalyst
can push to the Parquet scan where the column allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import date_lit


def min_nav(nav: Column, floor, inclusive: bool) -> Column:
    """NAV at or above (``inclusive``) or strictly above ``floor``; NULL NAV never passes."""
    return nav >= F.lit(floor) if inclusive else nav > F.lit(floor)


def in_date_range(dt: Column, start=None, end=None, end_inclusive: bool = True) -> Column:
    """Inclusive ``[start, end]`` or half-open ``[start, end)``; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (dt >= date_lit(start))
    if end is not None:
        cond = cond & ((dt <= date_lit(end)) if end_inclusive else (dt < date_lit(end)))
    return cond


def seasoned(created_dt: Column, on_date: Column, min_age_days: int) -> Column:
    """Created more than ``min_age_days`` before ``on_date``."""
    return created_dt < F.date_sub(on_date, min_age_days)


def positive_growth(value: Column, previous: Column) -> Column:
    """Both growth factors positive (a NULL on either side fails)."""
    return (value + 1 > 0) & (previous + 1 > 0)


def assets_or_zero(declared_assets: Column) -> Column:
    """Missing declared assets count as 0 (kept in decimal)."""
    return F.coalesce(declared_assets, F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")


def check_flag(net_deposit: Column, declared_assets: Column, tolerance) -> Column:
    """0 (flagged) when net deposits exceed declared assets + tolerance, else 1; equality and NULL pass."""
    return F.when(net_deposit > declared_assets + F.lit(tolerance), 0).otherwise(1).cast("int")


def amounts_as_double(*columns: str) -> list[Column]:
    """Money columns as floating point, for output files only (all arithmetic stays decimal)."""
    return [F.col(c).cast("double").alias(c) for c in columns]
