"""What arrived when, and which delivered ids lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..functions.labels import strip_space
from .allocations import snapshot_date


def feed_delivery_calendar(twr: DataFrame, nav: DataFrame, txn: DataFrame, member_list: DataFrame,
                           allocation_snapshot: DataFrame) -> DataFrame:
    """Rows per feed and delivery day, and the days since the feed's delivery before.

    Loaded feeds are dated by ``loaded_ts`` in UTC, feeds of files by the date in the
    file name; rows without a real date are counted under a NULL day.
    """
    listed_on = F.try_to_date(F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    loaded_on = utc_day(F.col("loaded_ts"))
    feeds = {"twr": (twr, loaded_on), "nav": (nav, loaded_on), "txn": (txn, loaded_on),
             "member_list": (member_list, listed_on),
             "allocation_snapshot": (allocation_snapshot, snapshot_date(F.col("file_name")))}
    counts = reduce(DataFrame.unionByName, (
        rows.groupBy(day.alias("delivery_dt")).agg(F.count("*").alias("row_total")).withColumn("feed", F.lit(feed))
        for feed, (rows, day) in feeds.items()))
    before = F.lag("delivery_dt").over(Window.partitionBy("feed").orderBy(F.col("delivery_dt").asc_nulls_first()))
    return counts.select("feed", "delivery_dt", "row_total", F.date_diff("delivery_dt", before).alias("gap_days"))


def unmatched_member_ids(roster: DataFrame, member_list: DataFrame, id_label: DataFrame,
                         portfolio: DataFrame) -> DataFrame:
    """Ids in cohort and lookup lists that no portfolio has, each with a likely correction.

    The correction is the smallest portfolio id that is the same but for case and
    surrounding white space. Blank ids are ignored. Ids are counted before any join.
    """
    sources = {"roster": roster.select("external_id"), "member_list": member_list.select("external_id"),
               "id_label": id_label.where(F.col("id_kind") == "external_id").select(F.col("id_value").alias("external_id"))}
    listed = reduce(DataFrame.unionByName, (ids.withColumn("source", F.lit(name)) for name, ids in sources.items()))
    listed = listed.groupBy("source", "external_id").agg(F.count("*").alias("listings")).withColumn(
        "plain_id", F.lower(strip_space(F.col("external_id")))).where("plain_id <> ''")
    known = portfolio.where(F.col("external_id").isNotNull()).select("external_id").distinct()
    likely = known.groupBy(F.lower(strip_space(F.col("external_id"))).alias("plain_id")).agg(
        F.min("external_id").alias("suggested_id"))
    return listed.join(known, "external_id", "left_anti").join(likely, "plain_id", "left").select(
        "source", "external_id", "listings", "suggested_id")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

FEED_DELIVERY_CALENDAR_SQL = r"""
WITH days AS (
  SELECT 'twr' AS feed, CAST(loaded_ts AS DATE) AS delivery_dt FROM twr
  UNION ALL SELECT 'nav', CAST(loaded_ts AS DATE) FROM nav
  UNION ALL SELECT 'txn', CAST(loaded_ts AS DATE) FROM txn
  UNION ALL SELECT 'member_list', TRY_CAST(regexp_extract(file_name, '\d{4}-\d{2}-\d{2}') AS DATE) FROM member_list
  UNION ALL SELECT 'allocation_snapshot',
    CAST(try_strptime(regexp_extract(file_name, 'allocation_(\d{8})_', 1), '%Y%m%d') AS DATE) FROM allocation_snapshot),
counts AS (SELECT feed, delivery_dt, count(*) AS row_total FROM days GROUP BY 1, 2)
SELECT *, delivery_dt - lag(delivery_dt) OVER (PARTITION BY feed ORDER BY delivery_dt NULLS FIRST) AS gap_days FROM counts"""

UNMATCHED_MEMBER_IDS_SQL = r"""
WITH listed AS (
  SELECT 'roster' AS source, external_id FROM roster UNION ALL SELECT 'member_list', external_id FROM member_list
  UNION ALL SELECT 'id_label', id_value FROM id_label WHERE id_kind = 'external_id'),
ids AS (SELECT source, external_id, count(*) AS listings FROM listed WHERE regexp_matches(external_id, '\S') GROUP BY 1, 2)
SELECT source, external_id, listings,
       (SELECT min(p.external_id) FROM portfolio p WHERE lower(trim(p.external_id)) = lower(trim(i.external_id))) AS suggested_id
FROM ids i WHERE NOT EXISTS (SELECT 1 FROM portfolio p WHERE p.external_id = i.external_id)"""
