"""Erasing former clients: every table is written anew without their rows, and what went is counted."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import strip_space
from ..session import materialise
from ..sources.tables import SCHEMAS, Folder, Source, read_delivered


def former_clients(portfolio: DataFrame) -> DataFrame:
    """Accounts all of whose portfolios are closed."""
    still_open = F.when(F.col("state").eqNullSafe("Closed"), 0).otherwise(1)
    return portfolio.groupBy("account_id").agg(F.max(still_open).alias("open")).where("open = 0").select("account_id")


def _loosely(external_id: Column) -> Column:
    """External ids match ignoring case and surrounding white space; blank ones match nothing."""
    return F.nullif(F.lower(strip_space(external_id)), F.lit(""))


def ids_to_erase(portfolio: DataFrame, accounts: DataFrame) -> DataFrame:
    """(kind, id) of all that identifies the accounts: themselves, their portfolios and their external ids.

    An external id that a remaining account uses too is kept.
    """
    gone = F.col("gone").isNotNull()
    owned = portfolio.join(accounts.select("account_id").distinct().withColumn("gone", F.lit(True)), "account_id", "left")
    external = owned.groupBy(_loosely(F.col("external_id")).alias("id")).agg(F.min(gone).alias("all_gone")).where("all_gone")
    return accounts.select(F.lit("account_id").alias("kind"), F.col("account_id").alias("id")).unionByName(
        owned.where(gone).select(F.lit("portfolio_id").alias("kind"), F.col("portfolio_id").alias("id"))).unionByName(
        external.select(F.lit("external_id").alias("kind"), "id")).dropna().distinct()


def _identified_by(table: DataFrame) -> tuple[Column, Column]:
    """Kind and value of the id that decides whether a row of the table goes."""
    if "id_kind" in table.columns:
        external = F.col("id_kind") == "external_id"
        return F.col("id_kind"), F.when(external, _loosely(F.col("id_value"))).otherwise(F.col("id_value"))
    kind = next(k for k in ("account_id", "portfolio_id", "external_id") if k in table.columns)
    return F.lit(kind), _loosely(F.col(kind)) if kind == "external_id" else F.col(kind)


def erase_clients(spark: SparkSession, source: Source, target: str, account_ids: Iterable[str] | None = None) -> DataFrame:
    """Write all tables to the folder ``target`` without the given accounts, and count what went and what stayed.

    By default former clients are erased. Rows that stay keep all their columns and
    repetitions. Nothing is changed in ``source``: its owner deletes it once readers use
    ``target``. The proof counts the rows that were really written, read back.
    """
    portfolio = read_delivered(spark, source, "portfolio")
    accounts = former_clients(portfolio) if account_ids is None else spark.createDataFrame(
        [(a,) for a in account_ids], "account_id string")
    erased = materialise(ids_to_erase(portfolio, accounts))
    counts = []
    for name in SCHEMAS:
        before = read_delivered(spark, source, name)
        kind, value = _identified_by(before)
        same = (kind == erased["kind"]) & (value == erased["id"])
        before.join(erased, same, "left_anti").write.parquet(f"{target}/{name}.parquet")
        after = read_delivered(spark, Folder(target), name)
        for rows, sign in ((before, 1), (after, -1)):
            counts.append(rows.agg(F.lit(name).alias("table_name"), (sign * F.count(F.lit(1))).alias("erased_rows"),
                                   (F.count(F.lit(1)) if sign < 0 else F.lit(0).cast("bigint")).alias("kept_rows")))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum("erased_rows").alias("erased_rows"), F.sum("kept_rows").alias("kept_rows"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the proof for former clients.
# ---------------------------------------------------------------------------

_GONE = {"account_id": "account_id IN (FROM accounts)", "portfolio_id": "portfolio_id IN (FROM portfolios)",
         "external_id": "lower(trim(external_id)) IN (FROM externals)"}
_GONE_BY_TABLE = {
    "portfolio": _GONE["account_id"], "crm_account": _GONE["account_id"],
    **dict.fromkeys(["twr", "nav", "daily_return", "txn", "allocation_snapshot"], _GONE["portfolio_id"]),
    **dict.fromkeys(["member_list", "roster"], _GONE["external_id"]),
    "id_label": "CASE id_kind WHEN 'portfolio_id' THEN id_value IN (FROM portfolios) "
                "WHEN 'external_id' THEN lower(trim(id_value)) IN (FROM externals) END"}

CLIENT_ERASURE_SQL = """
WITH accounts AS (SELECT account_id FROM portfolio GROUP BY 1 HAVING bool_and(state = 'Closed')),
portfolios AS (SELECT portfolio_id FROM portfolio WHERE account_id IN (FROM accounts)),
externals AS (SELECT lower(trim(external_id)) FROM portfolio WHERE trim(external_id) <> ''
              GROUP BY 1 HAVING bool_and(account_id IN (FROM accounts)))
""" + "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, count(*) FILTER ({gone}) AS erased_rows, "
                           f"count(*) - erased_rows AS kept_rows FROM {name}" for name, gone in _GONE_BY_TABLE.items())
