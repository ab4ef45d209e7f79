"""Table storage on plain Parquet folders: existence checks, partition overwrite and keyed merges.

A merge reads only the target partitions the update touches, combines them
with the update, keeps one row per key, materialises the result with
``checkpoint()`` (in the shared checkpoint folder, which cuts the lineage to
the files about to be replaced) and overwrites just those partitions.  Merging
the same update twice gives the same table, so a job that died half-way is
simply rerun.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import materialise


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def count_files(spark: SparkSession, path: str) -> int:
    """Number of files below a folder (or below all folders that a pattern matches)."""
    p, fs = _fs_path(spark, path)
    return sum(fs.getContentSummary(st.getPath()).getFileCount() for st in fs.globStatus(p) or [])


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to record finished batches)."""
    p, fs = _fs_path(spark, path)
    fs.create(p, True).close()


@contextmanager
def small_files_packed(spark: SparkSession, open_cost: int = 64 * 1024):
    """Within this block, reads put many small files into one task.

    Spark counts each file as 4 MB on top of its size, which gives thousands of tiny
    files thousands of tasks.
    """
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, str(open_cost))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], cluster: bool = False) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    ``cluster`` first shuffles rows by the partition columns so each partition
    is written by one task as one file -- right for many small partitions
    (dates, report dates), wrong for a few huge ones.  Nothing is written for
    an empty frame into a missing table, so a table folder always holds data
    files once it exists.
    """
    exists = path_exists(df.sparkSession, path)
    if not exists and df.isEmpty():
        return
    if cluster:
        tasks = max(df.sparkSession.sparkContext.defaultParallelism * 4, 1)
        df = df.repartition(tasks, *partition_cols)
    # a new table has nothing to replace, so its files needn't be moved into place one partition at a time
    write = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") if exists else df.write
    write.partitionBy(*partition_cols).parquet(path)


def append_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Append rows to a partitioned table; an empty frame writes nothing."""
    if not path_exists(df.sparkSession, path) and df.isEmpty():
        return
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` from a written table, or no rows where nothing was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)  # no file is opened to infer types


def record_batch(rows: DataFrame, store: str, keys: list[str], partition: str, batch_id: int) -> DataFrame:
    """Store the rows that no other batch has stored, and return them.

    A batch that was stopped half-way gets the same rows when it is replayed, and
    stores only those still missing, so whatever follows can simply be done again.
    Only partitions within the batch's own span are read.
    """
    spark = rows.sparkSession
    rows = materialise(rows.withColumn("batch", F.lit(batch_id).cast("long")))
    missing = rows
    if path_exists(spark, store):
        low, high = rows.agg(F.min(partition), F.max(partition)).first()
        stored = spark.read.parquet(store).where(F.col(partition).between(F.lit(low), F.lit(high)))
        stored = stored.select(*keys, partition, "batch") if partition not in keys else stored.select(*keys, "batch")
        rows = materialise(join_null_safe(rows, stored.where(F.col("batch") != batch_id), keys, "left_anti"))
        missing = join_null_safe(rows, stored.where(F.col("batch") == batch_id), keys, "left_anti")
    append_partitions(missing, store, [partition])
    return rows.drop("batch")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys``, a null matching a null; the right side's keys are dropped."""
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys))
    if how in ("left_semi", "left_anti"):
        right = right.select(*(f"_right_{k}" for k in keys))
    return left.join(right, same, how).drop(*(f"_right_{k}" for k in keys))


def merge_into(spark: SparkSession, updates: DataFrame, target: str, keys: list[str], partition_cols: list[str],
               order_desc: list[str] | None = None, update_wins_ties: bool = False) -> int:
    """Upsert ``updates`` into the Parquet table at ``target``; returns the number of partitions written.

    Per key the row with the greatest ``order_desc`` values wins; on a tie the
    target row is kept unless ``update_wins_ties``.  Without ``order_desc`` the
    update always wins.  ``updates`` must carry the partition columns.
    """
    cols = updates.columns
    upd = updates.select(*cols, F.lit(1 if update_wins_ties or not order_desc else 0).alias("_src"))
    if path_exists(spark, target):
        touched = updates.select(*partition_cols).distinct()
        first = partition_cols[0]
        low, high = touched.agg(F.min(first), F.max(first)).first()
        span = F.col(first).between(F.lit(low), F.lit(high))  # literal bounds prune folders before any is read
        current = spark.read.parquet(target).where(span).select(*cols).join(touched, partition_cols, "left_semi")
        current = current.select(*cols, F.lit(0 if update_wins_ties or not order_desc else 1).alias("_src"))
        both = current.unionByName(upd)
    else:
        both = upd
    order = [F.col(c).desc_nulls_last() for c in (order_desc or [])] + [F.col("_src").desc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    merged = both.select("*", F.row_number().over(w).alias("_rn")).where(F.col("_rn") == 1).select(*cols)
    merged = materialise(merged)
    n = merged.select(*partition_cols).distinct().count()
    overwrite_partitions(merged, target, partition_cols)
    return n


def replace_rows(spark: SparkSession, new_rows: DataFrame, target: str, scope: DataFrame, scope_keys: list[str],
                 partition_cols: list[str], scope_from: tuple[str, str] | None = None, cluster: bool = False,
                 span: Column | None = None) -> None:
    """Replace every target row in ``scope`` by ``new_rows``, rewriting only the partitions involved.

    A target row is in scope when its ``scope_keys`` appear in ``scope`` and,
    with ``scope_from = (column, from_column)``, its ``column`` is on or after
    the scope row's ``from_column``.  Rows in scope that are missing from
    ``new_rows`` disappear, so stale results do not survive a recomputation.
    ``span``, a condition on the partition columns that all rows in scope and all new
    rows meet, keeps other partitions from being read.
    """
    cols = new_rows.columns
    if not path_exists(spark, target):
        overwrite_partitions(new_rows, target, partition_cols, cluster)
        return
    current = spark.read.parquet(target).select(*cols)
    if span is not None:
        current = current.where(span)
    if scope_from:
        column, from_column = scope_from
        sc = scope.select(*scope_keys, F.col(from_column).alias("_from"))
        tagged = join_null_safe(current, sc, scope_keys, "left")
        in_scope = F.col("_from").isNotNull() & (F.col(column) >= F.col("_from"))
    else:
        sc = scope.select(*scope_keys).distinct().select("*", F.lit(True).alias("_from"))
        tagged = join_null_safe(current, sc, scope_keys, "left")
        in_scope = F.col("_from").isNotNull()
    old_parts = tagged.where(in_scope).select(*partition_cols)
    touched = new_rows.select(*partition_cols).unionByName(old_parts).distinct()
    keep = tagged.where(~in_scope).drop("_from").select(*cols).join(touched, partition_cols, "left_semi")
    merged = materialise(keep.unionByName(new_rows))
    emptied = touched.join(merged.select(*partition_cols).distinct(), partition_cols, "left_anti").collect()
    overwrite_partitions(merged, target, partition_cols, cluster)
    # A partition whose rows all vanished is overwritten with an empty file set.
    data_cols = [c for c in cols if c not in partition_cols]
    for row in emptied:
        sub = "/".join(f"{c}={row[c]}" for c in partition_cols)
        new_rows.select(*data_cols).limit(0).write.mode("overwrite").parquet(f"{target}/{sub}")
