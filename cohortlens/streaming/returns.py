"""Streaming business-day returns.

State is the return store (one row per portfolio and date, month partitions).
A micro-batch appends the rows it has not seen, then recomputes the
business-day returns of the portfolios it touched, from the folded date of
each portfolio's earliest new row on (a row only changes its own return and
the next observed row's), and replaces exactly those output rows.  Returns of
other portfolios and of earlier dates are not rewritten.  Of the time before the
batch's earliest row, only the last value of each portfolio is needed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import fold_weekend, month_start
from ..operators.returns import business_day_returns
from ..plans.storage import materialise, path_exists, record_batch, replace_rows
from ..sources.tables import SCHEMAS, nan_to_null
from .common import file_stream, run_until_caught_up


class BusinessDayReturnStream:
    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.store = os.path.join(work_dir, "twr_store")
        self.output = os.path.join(work_dir, "business_day_returns")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        rows = (batch.where(F.col("portfolio_id").isNotNull() & F.col("dt").isNotNull())
                     .select("portfolio_id", "dt", nan_to_null("twr"), month_start(F.col("dt")).alias("month"))
                     .dropDuplicates(["portfolio_id", "dt"]))
        rows = record_batch(rows, self.store, ["portfolio_id", "dt"], "month", batch_id)
        if rows.isEmpty():
            return
        scope = rows.groupBy("portfolio_id").agg(fold_weekend(F.min("dt")).alias("_from"))
        scope = materialise(scope)
        first = F.lit(scope.agg(F.min("_from")).first()[0])
        span = F.col("month") >= month_start(first)
        stored = spark.read.parquet(self.store).select("portfolio_id", "dt", "twr", "month")
        before = stored.where((F.col("month") <= month_start(first)) & (F.col("dt") < first))
        before = before.groupBy("portfolio_id").agg(F.max_by(F.struct("dt", "twr"), "dt").alias("_last"))
        history = stored.where(span & (F.col("dt") >= first)).select("portfolio_id", "dt", "twr").unionByName(
            before.select("portfolio_id", "_last.dt", "_last.twr"))
        fresh = business_day_returns(history.join(scope, "portfolio_id", "left_semi"))
        fresh = (fresh.join(scope, "portfolio_id").where(F.col("dt") >= F.col("_from"))
                      .select("portfolio_id", "dt", "business_day_return", month_start(F.col("dt")).alias("month")))
        replace_rows(spark, materialise(fresh), self.output, scope=scope, scope_keys=["portfolio_id"],
                     partition_cols=["month"], scope_from=("dt", "_from"), span=span)

    def result(self) -> DataFrame:
        if not path_exists(self.spark, self.output):
            return self.spark.createDataFrame([], "portfolio_id string, dt date, business_day_return double")
        return self.spark.read.parquet(self.output).select("portfolio_id", "dt", "business_day_return")


def twr_stream_business_day_returns(spark: SparkSession, source_dir: str, work_dir: str,
                                    checkpoint: str) -> DataFrame:
    """Keep business-day returns current over every cumulative-return delivery in ``source_dir``."""
    job = BusinessDayReturnStream(spark, work_dir)
    run_until_caught_up(file_stream(spark, source_dir, SCHEMAS["twr"]), job.process, checkpoint)
    return job.result()
