"""Reshaping round trips and bound-parameter SQL (rows made up for the tests)."""

import datetime as dt

from cohortlens.operators.reshape import align_series, pivot_cohort_matrix, unpivot_cohort_matrix
from cohortlens.sources.sql import sql_query


def test_pivot_then_unpivot_restores_non_null_cells(spark):
    long = spark.createDataFrame([(dt.date(2024, 1, 2), "Core 10", 0.1), (dt.date(2024, 1, 3), "Core 10", None),
                                  (dt.date(2024, 1, 3), "Active 20", -0.2)],
                                 "dt date, cohort string, avg_return double")
    wide = pivot_cohort_matrix(long, ["Core 10", "Active 20", "Core Plus 30"], "avg_return")
    assert len(wide.columns) == 4
    back = sorted(tuple(r) for r in unpivot_cohort_matrix(wide).collect())
    assert back == sorted(tuple(r) for r in long.where("avg_return IS NOT NULL").collect())


def test_align_series_on_union_of_dates(spark):
    a = spark.createDataFrame([(dt.date(2024, 1, 2), 1.0)], "dt date, nav double")
    b = spark.createDataFrame([(dt.date(2024, 1, 3), 2.0)], "dt date, nav double")
    got = sorted(tuple(r) for r in align_series({"a": a, "b": b}).collect())
    assert got == [(dt.date(2024, 1, 2), 1.0, None), (dt.date(2024, 1, 3), None, 2.0)]


def test_sql_query_binds_parameters(spark, sf001):
    df = sql_query(spark, sf001, "SELECT count(*) AS n FROM twr WHERE dt = :day", day=dt.date(2023, 1, 2))
    assert df.first()["n"] > 0


def test_snapshot_listing_reads_names_only(spark, scratch):
    import gzip
    import os
    from cohortlens.sources.files import list_snapshot_files
    for name in ["allocation_20240105_00000.json.gz", "allocation_20240112_00000.json.gz", "other.txt"]:
        with gzip.open(os.path.join(scratch, name), "wt") as fh:
            fh.write("[]")
    paths = sorted(r.path.rsplit("/", 1)[-1] for r in list_snapshot_files(spark, scratch, "2024-01-12").collect())
    assert paths == ["allocation_20240112_00000.json.gz"]
    assert list_snapshot_files(spark, scratch).count() == 2
