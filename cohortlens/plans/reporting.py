"""Report runs that read delivered files and write report files and tables.

Each run returns the main result read back from what it wrote, so the caller
sees exactly the delivered report.  Output folders must not exist yet (Spark
refuses to write over them); tables meant to be rerun use partition overwrite.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import date_lit
from ..functions.labels import RISK_LEVELS, STRATEGIES, label_risk_level, label_strategy
from ..operators import allocations, cohorts, dynamic
from ..operators.reshape import unpivot_cohort_matrix
from ..sources.files import (damaged_snapshot_files, list_member_list_files, pack_roster, read_member_list_files,
                             read_snapshot_files, read_wide_csv, unpack_roster, write_csv)
from .releases import publish, read_published
from .storage import materialise, overwrite_partitions, path_exists, read_or_empty, replace_rows, small_files_packed

COHORT_REPORT_SCHEMA = T.StructType([
    T.StructField("dt", T.DateType()), T.StructField("risk_level", T.IntegerType()),
    T.StructField("avg_return", T.DoubleType()), T.StructField("member_count", T.LongType()),
    T.StructField("strategy", T.StringType())])


def write_eligible_roster(eligible: DataFrame, path: str) -> None:
    """Write the eligible roster back in the one-column-per-cohort layout (null-padded), with an index column."""
    labels = sorted(r["cohort"] for r in eligible.select("cohort").distinct().collect())
    write_csv(pack_roster(eligible, labels), path, single_file=False)


def cohort_eligibility_run(spark: SparkSession, roster: DataFrame, portfolio: DataFrame, twr: DataFrame,
                           out_dir: str, cutoff=cohorts.DEFAULT_CUTOFF) -> DataFrame:
    """Eligible roster members, also written as a ragged CSV to ``out_dir/eligible_roster``."""
    eligible = cohorts.cohort_eligibility(roster, portfolio, twr, cutoff)
    path = os.path.join(out_dir, "eligible_roster")
    eligible.write.parquet(os.path.join(out_dir, "eligible"))
    eligible = spark.read.parquet(os.path.join(out_dir, "eligible"))
    write_eligible_roster(eligible, path)
    return eligible


def cohort_report_run(spark: SparkSession, roster_csv: str, portfolio: DataFrame, twr: DataFrame, out_dir: str,
                      cutoff=cohorts.DEFAULT_CUTOFF, start=cohorts.DEFAULT_START, end=cohorts.DEFAULT_END) -> DataFrame:
    """The fixed-cohort report from a ragged roster file.

    Reads the roster (one id column per cohort), writes the eligible roster in
    the same layout and the long report as a CSV with a header, and returns the
    report read back from that file.
    """
    roster = unpack_roster(read_wide_csv(spark, roster_csv), index_column="index")
    eligible = cohort_eligibility_run(spark, roster, portfolio, twr, out_dir, cutoff)
    report = cohorts.cohort_report(roster, portfolio, twr, cutoff, start, end, eligible=eligible)
    path = os.path.join(out_dir, "cohort_report")
    write_csv(report, path, order=("strategy", "risk_level", "dt"))
    return spark.read.schema(COHORT_REPORT_SCHEMA).option("header", True).csv(path)


def cohort_report_by_nav_weight_run(spark: SparkSession, roster: DataFrame, portfolio: DataFrame, twr: DataFrame,
                                    nav: DataFrame, out_dir: str) -> DataFrame:
    """The report with both means, written as a CSV with a header and read back from it."""
    report = cohorts.cohort_report_by_nav_weight(roster, portfolio, twr, nav)
    path = os.path.join(out_dir, "cohort_report_by_nav_weight")
    write_csv(report, path, order=("strategy", "risk_level", "dt"))
    return spark.read.schema(report.schema).option("header", True).csv(path)


def cohort_matrix_rows(spark: SparkSession, path: str) -> DataFrame:
    """A delivered date by cohort matrix file as one row per filled cell, the cohort label split into its parts.

    The cohorts are whatever columns the file has beside ``dt``.
    """
    cells = unpivot_cohort_matrix(read_wide_csv(spark, path))
    return cells.select(F.to_date("dt").alias("dt"), "cohort", label_strategy(F.col("cohort")).alias("strategy"),
                        label_risk_level(F.col("cohort")).alias("risk_level"),
                        F.col("avg_return").cast("double").alias("avg_return"))


def membership_run(spark: SparkSession, member_dir: str, out_dir: str) -> DataFrame:
    """Parse a folder of daily member-list files into membership rows partitioned by date.

    Files are recorded in ``out_dir/files`` with their size and modification time. The
    next run reads only lists that are new or have changed, and replaces the members of
    their cohorts and days. Lists that were moved away keep their rows. Rows whose file
    name does not parse go to ``out_dir/quarantine``.
    """
    target, record = os.path.join(out_dir, "membership"), os.path.join(out_dir, "files")
    schema = dynamic.membership_load(spark.createDataFrame([], "file_name string, external_id string")).schema
    first = not path_exists(spark, record)
    with small_files_packed(spark):  # many small files: list them once, and parse them once for all outputs
        listed = materialise(list_member_list_files(spark, member_dir))
        new = listed if first else materialise(listed.join(spark.read.parquet(record), listed.columns, "left_anti"))
        files = member_dir if first else [r.path for r in new.select("path").collect()]
        if not files:
            return read_or_empty(spark, target, schema)
        parsed = dynamic.parse_member_rows(read_member_list_files(spark, files))
        parsed = materialise(parsed.coalesce(max(spark.sparkContext.defaultParallelism, 1)))
    overwrite_partitions(dynamic.quarantine_from_parsed(parsed), os.path.join(out_dir, "quarantine"), ["file_name"])
    members = dynamic.membership_from_parsed(parsed)
    if path_exists(spark, target):
        scope = dynamic.parse_member_rows(new).select("strategy", "risk_level", "dt").distinct()
        replace_rows(spark, members, target, scope, scope.columns, ["dt"], cluster=True)
    else:
        overwrite_partitions(members, target, ["dt"], cluster=True)
    new.write.mode("append").parquet(record)
    return read_or_empty(spark, target, schema)


def write_cohort_slices(slices: DataFrame, path: str, keys=("strategy", "risk_level", "dt")) -> None:
    """Write every cell's contributing rows, partitioned by ``keys`` (by default one folder per cell).

    With one folder per cell the write is bound by file creation, not bytes;
    callers with many small cells can pass coarser ``keys`` (e.g. ``("dt",)``),
    the cell columns staying in the rows.  The shuffle gets an explicit task
    count (kept by adaptive execution) so partitions are written in parallel.
    """
    tasks = max(slices.sparkSession.sparkContext.defaultParallelism * 4, 1)
    slices.repartition(tasks, *keys).write.partitionBy(*keys).parquet(path)


def cohort_matrix(cells: DataFrame, value: str, strategies=STRATEGIES, risk_levels=RISK_LEVELS) -> DataFrame:
    """Date x cohort matrix of one measure; columns are ``<strategy>_<risk level>`` labels."""
    labels = [f"{s}_{r}" for s in strategies for r in risk_levels]
    label = F.concat_ws("_", F.col("strategy"), F.col("risk_level").cast("string"))
    return cells.select("dt", label.alias("_label"), value).groupBy("dt").pivot("_label", labels).agg(F.first(value))


def dynamic_cohort_run(spark: SparkSession, member_dir: str, daily_return: DataFrame, nav: DataFrame,
                       portfolio: DataFrame, out_dir: str, start=dynamic.DEFAULT_START, end=dynamic.DEFAULT_END,
                       min_nav=dynamic.DEFAULT_MIN_NAV, slice_keys=("dt",)) -> DataFrame:
    """Dynamic-cohort means from a folder of member lists.

    The member lists are parsed once into the membership table (by date), the
    contributing rows of every cohort-day are written partitioned by
    ``slice_keys``, the return and count matrices go to CSVs with headers, and
    the long result is returned read back from its table.
    """
    membership = membership_run(spark, member_dir, os.path.join(out_dir, "membership_load"))
    slices = dynamic.cohort_slices(membership, daily_return, nav, portfolio, start, end, min_nav)
    slices_path = os.path.join(out_dir, "slices")
    write_cohort_slices(slices, slices_path, slice_keys)
    slices = spark.read.schema(slices.schema).parquet(slices_path)
    result = dynamic.dynamic_cohort_returns(spark, membership, daily_return, nav, portfolio, start, end, min_nav,
                                            slices=slices)
    table = os.path.join(out_dir, "dynamic_cohort_returns")
    result.write.parquet(table)
    result = spark.read.parquet(table)
    write_csv(cohort_matrix(result, "avg_return"), os.path.join(out_dir, "return_matrix"), order=("dt",))
    write_csv(cohort_matrix(result, "row_count"), os.path.join(out_dir, "count_matrix"), order=("dt",))
    return result


def parsed_snapshots(spark: SparkSession, files: str | list[str], snapshot_dt=None) -> DataFrame:
    """Parsed records of snapshot files; a damaged file is one record with the reason that it can't be read."""
    parsed = materialise(allocations.parse_records(read_snapshot_files(spark, files, snapshot_dt)))
    damaged = damaged_snapshot_files(spark, files, parsed, snapshot_dt)
    no_text = F.lit(None).cast("string")
    damaged = allocations.parse_records(damaged.select("*", no_text.alias("portfolio_id"), no_text.alias("payload")))
    return parsed.unionByName(damaged.withColumn("reason", F.col("problem")).drop("problem"))


def snapshot_load_run(spark: SparkSession, snapshot_dir: str, out_dir: str, snapshot_dt=None) -> DataFrame:
    """Read snapshot files (optionally one date), quarantine bad records and files, write parsed snapshots by date."""
    parsed = parsed_snapshots(spark, snapshot_dir, snapshot_dt)
    allocations.snapshot_quarantine(parsed).write.parquet(os.path.join(out_dir, "quarantine"))
    summary = allocations.snapshot_summary(allocations.latest_records(allocations.valid_records(parsed)))
    target = os.path.join(out_dir, "snapshots")
    overwrite_partitions(summary, target, ["snapshot_dt"], cluster=True)
    return read_or_empty(spark, target, summary.schema)


def write_weekly_reports(checks: DataFrame, target: str, start=None, end=None) -> DataFrame:
    """One report per report date (partition ``report_date``); a rerun replaces only the dates it covers.

    All reports of a run appear at once (see ``releases``). With ``start`` and ``end``,
    every date between them is covered, so an earlier report of a date that has no rows
    any more goes.
    """
    checks, covered = materialise(checks), None
    if start is not None:
        covered = F.col("report_date").cast("date").between(date_lit(start), date_lit(end))
    publish(checks, target, "report_date", covered)
    return read_weekly_reports(checks.sparkSession, target, checks.schema)


def read_weekly_reports(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The published weekly reports."""
    return read_published(spark, target, schema, "report_date")
