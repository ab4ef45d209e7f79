"""Running a file-source stream to completion with an idempotent batch function."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..plans.storage import count_files

CATCH_UP_BATCHES = 8


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """A streaming DataFrame over the files of ``source_dir``, oldest first.

    A micro-batch takes an equal share of the files, so that a backlog of any number of
    files is worked off in ``CATCH_UP_BATCHES`` batches: each batch also reads what is
    stored already, which would grow with the square of the files if they came singly.
    """
    if max_files_per_trigger is None:
        max_files_per_trigger = max(1, math.ceil(count_files(spark, source_dir) / CATCH_UP_BATCHES))
    reader = spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(source_dir)


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                        query_name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop (``availableNow``).

    Scheduling the same call again later continues from the checkpoint; for a
    continuously running job use a processing-time trigger instead.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
