"""Partitioned tables that are published one whole run at a time.

A run writes its partitions into a folder of its own, ``versions/version=<run>``.
Only then does it write a release: a small table that says for every partition which
version is current. Readers follow the latest finished release, so they see all of a
run or nothing of it, also if the job dies halfway or runs while they read. Partitions
that a run doesn't cover stay as they are.

Versions that no release names any more can be deleted by whoever owns the storage,
once no reader uses them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .storage import list_names, path_exists

NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of a null partition value


def latest_release(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest release that was written to its end."""
    for name in reversed(list_names(spark, f"{target}/releases")):
        if path_exists(spark, f"{target}/releases/{name}/_SUCCESS"):
            return f"{target}/releases/{name}"
    return None


def publish(rows: DataFrame, target: str, partition: str, covered: Column | None = None) -> None:
    """Publish ``rows`` as the current content of their partitions (dates or numbers) of the table at ``target``.

    ``covered`` is a condition on ``partition``: partitions that meet it belong to this
    run too, and go if the run has no rows for them. Two runs that publish at once can't
    both succeed: the second one finds its release taken and fails.
    """
    spark = rows.sparkSession
    earlier, names = latest_release(spark, target), list_names(spark, f"{target}/releases")
    number = int(names[-1]) + 1 if names else 0
    version = f"{number:08d}-{uuid.uuid4().hex[:8]}"
    tasks = max(spark.sparkContext.defaultParallelism * 4, 1)
    folder = f"{target}/versions/version={version}"
    rows.repartition(tasks, partition).write.partitionBy(partition).parquet(folder)
    value = F.coalesce(F.col(partition).cast("string"), F.lit(NULL_FOLDER)).alias(partition)
    release = rows.select(value).distinct().withColumn("version", F.lit(version))
    if earlier:
        kept = spark.read.parquet(earlier).join(release, partition, "left_anti")
        release = release.unionByName(kept if covered is None else kept.where(~F.coalesce(covered, F.lit(False))))
    release.coalesce(1).write.parquet(f"{target}/releases/{number:08d}")


def read_published(spark: SparkSession, target: str, schema: StructType, partition: str) -> DataFrame:
    """The current rows of a published table; none if nothing was published. Only current partitions are listed."""
    release = latest_release(spark, target)
    current = spark.read.parquet(release).collect() if release else []  # one row for each partition
    if not current:
        return spark.createDataFrame([], schema)
    base = f"{target}/versions"
    folders = [f"{base}/version={r['version']}/{partition}={r[partition]}" for r in current]
    rows = spark.read.option("basePath", base).schema(schema).parquet(*folders)
    return rows.select(*schema.names)
