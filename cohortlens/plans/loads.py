"""Loads and merges of the delivered feeds into clean, keyed tables.

Every job is idempotent: rerunning it with the same input rewrites the same
partitions with the same rows, and merges keep one row per key.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import calendar_day, month_start, utc_day
from ..operators.deposits import txn_ingest
from ..session import work_path
from ..sources.files import read_text_table
from ..sources.tables import SCHEMAS, Catalog, Source, nan_to_null, read_delivered, validate_schema
from .storage import list_names, merge_into, overwrite_partitions, path_exists, touch

PORTFOLIO_COLUMNS = [f.name for f in SCHEMAS["portfolio"].fields]


def clean_twr(twr_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the return feed into clean rows (one per key, NaN as NULL) and rejected rows (NULL key)."""
    rows = validate_schema(twr_raw, "twr")
    bad_key = F.col("portfolio_id").isNull() | F.col("dt").isNull()
    rejected = rows.where(bad_key).select("*", F.lit("null portfolio_id or dt").alias("reason"))
    clean = (rows.where(~bad_key).select("portfolio_id", "dt", nan_to_null("twr"), "loaded_ts")
                 .dropDuplicates(["portfolio_id", "dt"]))
    return clean, rejected


def twr_load(spark: SparkSession, twr_raw: DataFrame, target: str) -> DataFrame:
    """Load the cumulative return feed into ``target``, partitioned by month of dt.

    Rows with a NULL key go to ``<target>_rejected`` (by month of arrival).
    Each run replaces the months it covers, so a rerun never duplicates rows.
    """
    clean, rejected = clean_twr(twr_raw)
    overwrite_partitions(clean.select("*", month_start(F.col("dt")).alias("month")), target, ["month"])
    rejected = rejected.select("*", month_start(F.col("loaded_ts")).alias("load_month"))
    overwrite_partitions(rejected, f"{target}_rejected", ["load_month"])
    return spark.read.parquet(target).select("portfolio_id", "dt", "twr", "loaded_ts")


def nav_merge_batch(spark: SparkSession, batch: DataFrame, target: str) -> int:
    """Merge one NAV delivery into the keyed NAV table (month partitions of dt).

    An existing key takes the row with the later ``loaded_ts``; a tie keeps the
    target row.  Merging the same batch again changes nothing.
    """
    rows = batch.select("portfolio_id", "dt", "nav", "loaded_ts", month_start(F.col("dt")).alias("month"))
    return merge_into(spark, rows, target, ["portfolio_id", "dt"], ["month"], order_desc=["loaded_ts"])


def nav_upsert(spark: SparkSession, batches: Iterable[tuple[str, DataFrame]], target: str) -> DataFrame:
    """Merge NAV batches in order, recording each finished batch so a restart resumes after the last one.

    ``batches`` yields ``(batch_id, DataFrame)``; a batch whose marker exists in
    ``<target>_batches`` is skipped.  Because a merge is idempotent, a batch
    that was merged but not yet marked is simply merged again.
    """
    done_dir = f"{target}_batches"
    done = set(list_names(spark, done_dir))
    for batch_id, batch in batches:
        if batch_id in done:
            continue
        nav_merge_batch(spark, batch, target)
        touch(spark, f"{done_dir}/{batch_id}")
    return read_nav_table(spark, target)


def read_nav_table(spark: SparkSession, target: str) -> DataFrame:
    if not path_exists(spark, target):
        return spark.createDataFrame([], "portfolio_id string, dt date, nav decimal(18,2), loaded_ts timestamp")
    return spark.read.parquet(target).select("portfolio_id", "dt", "nav", "loaded_ts")


def portfolio_dim_refresh(spark: SparkSession, delivery: DataFrame, target: str, buckets: int = 16) -> DataFrame:
    """Upsert a portfolio delivery into the dimension table keyed by portfolio_id.

    Delivered keys are overwritten with the delivered values (repeated rows
    collapse), absent keys stay.  The table is spread over ``buckets`` hash
    partitions of portfolio_id so a delivery rewrites only the buckets it
    touches.
    """
    rows = validate_schema(delivery, "portfolio").dropDuplicates(["portfolio_id"])
    rows = rows.select("*", F.pmod(F.xxhash64("portfolio_id"), F.lit(buckets)).cast("int").alias("bucket"))
    merge_into(spark, rows, target, ["portfolio_id"], ["bucket"], order_desc=None)
    return spark.read.parquet(target).select(*PORTFOLIO_COLUMNS)


def txn_ingest_job(spark: SparkSession, txn_raw: DataFrame, target: str) -> DataFrame:
    """Write the clean ledger (merged by txn_id, month partitions of txn_dt) and its quarantine.

    A rerun, or a delivery that repeats earlier rows, adds no row twice: the
    clean table is merged on txn_id and the quarantine on (txn_id, reason).
    """
    clean, quarantined = txn_ingest(validate_schema(txn_raw, "txn"))
    cols = clean.columns
    merge_into(spark, clean.select(*cols, month_start(F.col("txn_dt")).alias("month")), target, ["txn_id"],
               ["month"], order_desc=["loaded_ts"], update_wins_ties=True)
    q = quarantined.select("*", month_start(F.col("txn_dt")).alias("month"))
    merge_into(spark, q, f"{target}_quarantine", ["txn_id", "reason"], ["month"], order_desc=["loaded_ts"],
               update_wins_ties=True)
    return spark.read.parquet(target).select(*cols)


def typed_ledger(delivered: DataFrame) -> DataFrame:
    """A delivered ledger with the ledger's types, and the ``reason`` why a line can't be used.

    ``txn_dt`` is the day as written, whatever hour or offset follows it; of a timestamp, the
    day in UTC. ``loaded_ts`` is in UTC unless it names an offset.
    """
    day, loaded = F.col("txn_dt"), F.col("loaded_ts")
    day = utc_day(day) if delivered.schema["txn_dt"].dataType.typeName() == "timestamp" else calendar_day(day)
    if delivered.schema["loaded_ts"].dataType.typeName() == "string":
        loaded = F.when(loaded.rlike("(Z|[+-][0-9]{2}:?[0-9]{2})$"), loaded).otherwise(F.concat(loaded, F.lit("Z")))
    values = {"txn_dt": day, "loaded_ts": loaded}
    types = {f.name: f.dataType for f in SCHEMAS["txn"].fields}
    typed = {name: values.get(name, F.col(name)).try_cast(kind) for name, kind in types.items()}
    unread = [F.when(F.col(name).isNotNull() & typed[name].isNull(), f"{name}: can't be read") for name in ("amount", "loaded_ts")]
    reason = F.coalesce(F.when(typed["txn_dt"].isNull(), "txn_dt: no real date"),
                        F.when(typed["txn_id"].isNull(), "txn_id: no number"), *unread)
    return delivered.select(*(value.alias(name) for name, value in typed.items()), reason.alias("reason"),
                            F.to_json(F.struct(*types), {"ignoreNullFields": "false"}).alias("line"))


def ledger_file_import(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load a ledger delivered as text files into the new folder ``target``, each txn_id once.

    Lines that can't be used go to ``<target>_quarantine`` as they were delivered, with the
    reason; they never displace a good line of the same txn_id.
    """
    rows = typed_ledger(read_text_table(spark, path))
    rows.where("reason IS NOT NULL").select("reason", "line").write.parquet(f"{target}_quarantine")
    rows.where("reason IS NULL").drop("reason", "line").dropDuplicates(["txn_id"]).write.parquet(target)
    return spark.read.schema(SCHEMAS["txn"]).parquet(target)


def control_totals(table: DataFrame, name: str) -> DataFrame:
    """Columns, rows, and rows beyond the first of each set of equal ones (null equals null, NaN equals NaN)."""
    sizes = table.groupBy(*(F.col(f"`{c}`") for c in table.columns)).agg(F.count(F.lit(1)).alias("_rows"))
    rows = F.coalesce(F.sum("_rows"), F.lit(0))
    return sizes.agg(F.lit(name).alias("table_name"), F.lit(len(table.columns)).alias("column_total"),
                     rows.alias("row_total"), (rows - F.count(F.lit(1))).alias("repeated_rows"))


def publish_tables(spark: SparkSession, source: Source, database: str, names: Iterable[str] = tuple(SCHEMAS)) -> DataFrame:
    """Publish delivered feeds as tables of ``database``, and return their control totals, read back by name.

    Tables keep the columns, types and rows of the delivery; an earlier table of the
    name is replaced. Reports read them with ``Catalog(database)``. A database that
    doesn't exist yet is created below the shared work folder.
    """
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{work_path(spark, database)}'")
    totals = []
    for name in names:
        read_delivered(spark, source, name).write.mode("overwrite").saveAsTable(f"`{database}`.`{name}`")
        totals.append(control_totals(read_delivered(spark, Catalog(database), name), name))
    return reduce(DataFrame.unionByName, totals)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the tables the loads must end with.
# ---------------------------------------------------------------------------

TWR_LOAD_SQL = """
SELECT DISTINCT portfolio_id, dt, CASE WHEN isnan(twr) THEN NULL ELSE twr END AS twr, loaded_ts
FROM twr WHERE portfolio_id IS NOT NULL AND dt IS NOT NULL"""

NAV_UPSERT_SQL = """
SELECT portfolio_id, dt, arg_max(nav, loaded_ts) AS nav, max(loaded_ts) AS loaded_ts FROM nav GROUP BY 1, 2"""

LEDGER_FILE_IMPORT_SQL = "SELECT DISTINCT * FROM txn"

PORTFOLIO_DIM_REFRESH_SQL = "SELECT DISTINCT * FROM portfolio"

WAREHOUSE_REFRESH_SQL = "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, {len(schema)} AS column_total, (SELECT count(*) FROM {name}) AS row_total,
       (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows"""
                                               for name, schema in SCHEMAS.items())
