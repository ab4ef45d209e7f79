"""Schemas of the warehouse tables, and readers for folders and catalogs.

Reading Parquet with an explicit schema skips footer-based inference on very large
folders and fixes the types every operator relies on (money is decimal(18,2),
dates are dates).  Columns not listed are not read, so scans stay pruned.  Tables of
other formats and of a catalog are brought to the same columns and types.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import calendar_day

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "portfolio": T.StructType([
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("external_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("bank_number", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("risk_level", T.IntegerType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("created_dt", T.DateType()),
        T.StructField("current_nav", MONEY),
    ]),
    "crm_account": T.StructType([
        T.StructField("account_id", T.StringType()),
        T.StructField("declared_assets", MONEY),
        T.StructField("updated_ts", T.TimestampType()),
        T.StructField("service_tier", T.StringType()),
    ]),
    "twr": T.StructType([
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("twr", T.DoubleType()),
        T.StructField("loaded_ts", T.TimestampType()),
    ]),
    "nav": T.StructType([
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("nav", MONEY),
        T.StructField("loaded_ts", T.TimestampType()),
    ]),
    "daily_return": T.StructType([
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("dt", T.DateType()),
        T.StructField("daily_return", T.DoubleType()),
    ]),
    "txn": T.StructType([
        T.StructField("txn_id", T.LongType()),
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("bank_number", T.StringType()),
        T.StructField("txn_dt", T.DateType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("product_line", T.StringType()),
        T.StructField("booking_text", T.StringType()),
        T.StructField("loaded_ts", T.TimestampType()),
    ]),
    "member_list": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("external_id", T.StringType()),
    ]),
    "roster": T.StructType([
        T.StructField("cohort", T.StringType()),
        T.StructField("external_id", T.StringType()),
    ]),
    "allocation_snapshot": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]),
    "id_label": T.StructType([
        T.StructField("label", T.StringType()),
        T.StructField("id_kind", T.StringType()),
        T.StructField("id_value", T.StringType()),
    ]),
}

# Keys on which repeated deliveries are whole-row copies; one row per key is kept.
COPY_KEYS: dict[str, list[str]] = {
    "portfolio": ["portfolio_id"],
    "twr": ["portfolio_id", "dt"],
    "nav": ["portfolio_id", "dt"],
    "daily_return": ["portfolio_id", "dt"],
    "txn": ["txn_id"],
}


@dataclass(frozen=True)
class Folder:
    """Tables below a folder: one dataset ``<name>.<format>`` each, in any format that Spark reads."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Catalog:
    """Tables of one database of the session's catalog, under their own names."""

    database: str


Source = str | Folder | Catalog  # a text is a folder of Parquet tables


def validate_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns with their expected types; a missing column fails here, not downstream.

    Days may be given as dates, timestamps or ISO text.
    """
    schema = SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    return df.select(*[calendar_day(F.col(f.name)).alias(f.name)
                       if f.dataType == T.DateType() and df.schema[f.name].dataType != T.DateType()
                       else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_delivered(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """One table with whatever columns and types it was delivered with."""
    if isinstance(source, Catalog):
        return spark.table(f"`{source.database}`.`{name}`")
    folder = Folder(source) if isinstance(source, str) else source
    return spark.read.format(folder.format).options(**folder.options).load(
        os.path.join(folder.path, f"{name}.{folder.format}"))


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """One table with its pinned schema."""
    folder = Folder(source) if isinstance(source, str) else source
    if isinstance(folder, Folder) and folder.format == "parquet":
        return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(folder.path, f"{name}.parquet"))
    return validate_schema(read_delivered(spark, source, name), name)


def nan_to_null(column: str) -> Column:
    """NaN is not a missing value to Spark (it sorts high and poisons sums); map it to NULL."""
    c = F.col(column)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c).alias(column)


def distinct_copies(df: DataFrame, name: str) -> DataFrame:
    """Drop repeated deliveries of a table whose copies agree on its key."""
    return df.dropDuplicates(COPY_KEYS[name])


class Tables:
    """Lazy accessor for the tables of one folder or database, cleaned the way most reports need them."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.source = source

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    def portfolio(self) -> DataFrame:
        """One row per portfolio_id."""
        return distinct_copies(self.raw("portfolio"), "portfolio")

    def twr(self) -> DataFrame:
        """Cumulative returns as delivered, NaN mapped to NULL; copies still present."""
        return self.raw("twr").select("portfolio_id", "dt", nan_to_null("twr"), "loaded_ts")

    def nav(self) -> DataFrame:
        return self.raw("nav")

    def daily_return(self) -> DataFrame:
        return self.raw("daily_return").select("portfolio_id", "dt", nan_to_null("daily_return"))

    def txn(self) -> DataFrame:
        """One row per txn_id."""
        return distinct_copies(self.raw("txn"), "txn")

    def crm_account(self) -> DataFrame:
        return self.raw("crm_account")

    def member_list(self) -> DataFrame:
        return self.raw("member_list")

    def roster(self) -> DataFrame:
        return self.raw("roster")

    def allocation_snapshot(self) -> DataFrame:
        return self.raw("allocation_snapshot")

    def id_label(self) -> DataFrame:
        return self.raw("id_label")
