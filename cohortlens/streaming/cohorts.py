"""Streaming dynamic-cohort means.

Member lists and daily returns arrive as two file streams, unioned into one
query (one checkpoint) with a ``kind`` column.  A micro-batch appends unseen
rows to the membership and return stores, then recomputes the cohort cells of
the months it touched and overwrites those months of the output.  Tables are
partitioned by month, as folders of single days would hold little but file
overhead.  The output is seeded with the full grid (every cohort and day, count
0), so each month always holds all its cells and the final table equals the
batch report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_lit, month_start
from ..operators import dynamic
from ..plans.storage import materialise, overwrite_partitions, path_exists, read_or_empty, record_batch
from ..sources.tables import SCHEMAS, nan_to_null
from .common import file_stream, run_until_caught_up

EVENT_SCHEMA = "kind string, file_name string, external_id string, portfolio_id string, dt date, daily_return double"


class DynamicCohortStream:
    def __init__(self, spark: SparkSession, nav: DataFrame, portfolio: DataFrame, work_dir: str,
                 start=dynamic.DEFAULT_START, end=dynamic.DEFAULT_END, min_nav=dynamic.DEFAULT_MIN_NAV):
        self.spark, self.nav, self.portfolio = spark, nav, portfolio
        self.start, self.end, self.min_nav = start, end, min_nav
        self.members = os.path.join(work_dir, "membership")
        self.returns = os.path.join(work_dir, "daily_return")
        self.output = os.path.join(work_dir, "dynamic_cohort_returns")

    def seed(self) -> None:
        """Write the empty grid once, so cells without any input still appear with count 0."""
        if path_exists(self.spark, self.output):
            return
        grid = dynamic.cohort_grid(self.spark, self.start, self.end)
        empty = grid.select("dt", "strategy", "risk_level", F.lit(None).cast("double").alias("avg_return"),
                            F.lit(0).cast("long").alias("row_count"))
        self._write(empty)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        s, e = date_lit(self.start), date_lit(self.end)
        members = dynamic.membership_load(batch.where(F.col("kind") == "members").select("file_name", "external_id"))
        members = members.where(F.col("dt").between(s, e)).select("*", month_start(F.col("dt")).alias("month"))
        rets = (batch.where((F.col("kind") == "returns") & F.col("dt").between(s, e))
                     .select("portfolio_id", "dt", "daily_return", month_start(F.col("dt")).alias("month"))
                     .dropDuplicates(["portfolio_id", "dt"]))
        new_m = record_batch(members, self.members, ["strategy", "risk_level", "dt", "external_id"], "month", batch_id)
        new_r = record_batch(rets, self.returns, ["portfolio_id", "dt"], "month", batch_id)
        months = [r.month for r in new_m.select("month").unionByName(new_r.select("month")).distinct().collect()]
        if not months:
            return
        touched = month_start(F.col("dt")).isin(months)
        # The touched span bounds the read of dated rows, so the range filter reaches the scan.
        span = F.col("dt").between(F.lit(min(months)), F.last_day(F.lit(max(months))))
        cells = dynamic.dynamic_cohort_returns(
            self.spark, self._read(self.members, members, months), self._read(self.returns, rets, months),
            self.nav.where(span & touched), self.portfolio, self.start, self.end, self.min_nav)
        self._write(materialise(cells.where(touched)))

    def _read(self, path: str, like: DataFrame, months: list) -> DataFrame:
        return read_or_empty(self.spark, path, like.schema).where(F.col("month").isin(months)).drop("month")

    def _write(self, cells: DataFrame) -> None:
        overwrite_partitions(cells.select("*", month_start(F.col("dt")).alias("month")), self.output, ["month"],
                             cluster=True)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.output).select("dt", "strategy", "risk_level", "avg_return", "row_count")


def dynamic_cohort_stream(spark: SparkSession, member_dir: str, return_dir: str, nav: DataFrame,
                          portfolio: DataFrame, work_dir: str, checkpoint: str, **params) -> DataFrame:
    """Maintain dynamic-cohort means over member-list and daily-return deliveries; returns the output table."""
    members = file_stream(spark, member_dir, SCHEMAS["member_list"]).select(
        F.lit("members").alias("kind"), "file_name", "external_id", F.lit(None).cast("string").alias("portfolio_id"),
        F.lit(None).cast("date").alias("dt"), F.lit(None).cast("double").alias("daily_return"))
    rets = file_stream(spark, return_dir, SCHEMAS["daily_return"]).select(
        F.lit("returns").alias("kind"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("string").alias("external_id"), "portfolio_id", "dt", nan_to_null("daily_return"))
    job = DynamicCohortStream(spark, nav, portfolio, work_dir, **params)
    job.seed()
    run_until_caught_up(members.unionByName(rets), job.process, checkpoint)
    return job.result()
