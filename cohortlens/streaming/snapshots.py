"""Streaming load of allocation snapshot files.

The file source lists each gzipped JSON array file once (across restarts, via
the checkpoint) and hands its path on; the file itself is read as in the batch load,
so a damaged one doesn't stop the stream.  Per micro-batch: damaged files and invalid
records are written to the quarantine, partitioned by file so a replayed batch
overwrites its own rows;
parsed snapshots are upserted by (snapshot_dt, portfolio_id), the record from
the file name sorting last winning, in snapshot-date partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import allocations
from ..plans.reporting import parsed_snapshots
from ..plans.storage import merge_into, overwrite_partitions, path_exists
from ..sources.files import snapshot_file_glob
from .common import file_stream, run_until_caught_up

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
SUMMARY_COLUMNS = ["snapshot_dt", "portfolio_id", "file_name", "root_name", "root_value", "lines"]


class SnapshotStream:
    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.quarantine = os.path.join(work_dir, "quarantine")
        self.table = os.path.join(work_dir, "snapshots")

    def process(self, batch: DataFrame, _batch_id: int) -> None:
        paths = [r.path for r in batch.select("path").collect()]  # as many as a batch may have files
        if not paths:
            return
        parsed = parsed_snapshots(self.spark, paths)
        bad = allocations.snapshot_quarantine(parsed)
        if not bad.isEmpty():
            overwrite_partitions(bad.select("portfolio_id", "snapshot_dt", "reason", "file_name"),
                                 self.quarantine, ["file_name"])
        summary = allocations.snapshot_summary(allocations.latest_records(allocations.valid_records(parsed)))
        merge_into(self.spark, summary.select(*SUMMARY_COLUMNS), self.table, ["snapshot_dt", "portfolio_id"],
                   ["snapshot_dt"], order_desc=["file_name"], update_wins_ties=True)

    def result(self) -> DataFrame:
        if not path_exists(self.spark, self.table):
            return self.spark.createDataFrame([], "snapshot_dt date, portfolio_id string, file_name string, "
                                                  "root_name string, root_value double, lines int")
        return self.spark.read.parquet(self.table).select(*SUMMARY_COLUMNS)


def snapshot_stream_load(spark: SparkSession, source_dir: str, work_dir: str, checkpoint: str) -> DataFrame:
    """Load every snapshot file landing in ``source_dir``; returns the upserted snapshot table."""
    stream = file_stream(spark, source_dir, FILE_SCHEMA, fmt="binaryFile", pathGlobFilter=snapshot_file_glob())
    job = SnapshotStream(spark, work_dir)
    run_until_caught_up(stream, job.process, checkpoint)
    return job.result()
