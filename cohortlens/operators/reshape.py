"""Long <-> wide reshaping of cohort results and alignment of several series on their dates.

Data stays long inside every plan; the wide date x label matrix is produced
only for output, with the label list given explicitly (a pivot without it
would first run a job to find the labels, and empty columns would vanish).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_cohort_matrix(long: DataFrame, labels: list[str], value: str, label: str = "cohort",
                        index: str = "dt") -> DataFrame:
    """Long ``(index, label, value)`` -> one row per index value and one column per label."""
    return long.groupBy(index).pivot(label, labels).agg(F.first(value))


def unpivot_cohort_matrix(wide: DataFrame, index: str = "dt", label: str = "cohort",
                          value: str = "avg_return") -> DataFrame:
    """Wide matrix -> long ``(index, label, value)``, dropping empty cells."""
    cols = [c for c in wide.columns if c != index]
    long = wide.unpivot([index], [F.col(f"`{c}`") for c in cols], label, value)
    return long.where(F.col(value).isNotNull())


def align_series(series: dict[str, DataFrame], index: str = "dt", value: str = "nav") -> DataFrame:
    """Align labelled series on the union of their dates: one column per label, NULL where a series has no row.

    Written as one union plus one pivot rather than a chain of full outer
    joins, so it costs a single shuffle however many series there are.
    """
    if not series:
        raise ValueError("align_series needs at least one series")
    tagged = [df.select(F.col(index), F.lit(name).alias("_label"), F.col(value)) for name, df in series.items()]
    return pivot_cohort_matrix(reduce(DataFrame.unionByName, tagged), list(series), value, "_label", index)
