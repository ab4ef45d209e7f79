"""File round trips and streaming jobs against their batch counterparts (inputs are made up here)."""

import csv
import datetime as dt
import gzip
import json
import os
from decimal import Decimal

from cohortlens.operators import deposits, dynamic, returns
from cohortlens.plans import loads, reporting
from cohortlens.sources.files import (pack_roster, read_member_list_files, read_snapshot_files, read_wide_csv,
                                     unpack_roster, write_csv)
from cohortlens.sources.tables import SCHEMAS
from cohortlens.streaming import ledger
from cohortlens.streaming import returns as stream_returns
from cohortlens.streaming import snapshots as stream_snapshots
from tests.support import assert_same_rows


def test_member_list_files_parse_names_with_spaces(spark, scratch):
    folder = os.path.join(scratch, "lists")
    os.makedirs(folder)
    for name, ids in {"members_Core Plus_50_2024-01-02.csv": ["X1", " X2", "X1", ""],
                      "members_Active_100_2024-01-03.csv": ["X3"], "members_bad.csv": ["X9"]}.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow(["0"])
            for i in ids:
                w.writerow([i])
    rows = read_member_list_files(spark, folder)
    got = sorted(tuple(r) for r in dynamic.membership_load(rows).collect())
    assert got == [("Active", 100, dt.date(2024, 1, 3), "X3"), ("Core Plus", 50, dt.date(2024, 1, 2), " X2"),
                   ("Core Plus", 50, dt.date(2024, 1, 2), "X1")]
    assert [r.file_name for r in dynamic.membership_quarantine(rows).collect()] == ["members_bad.csv"]


def test_roster_round_trip(spark, scratch):
    pairs = spark.createDataFrame([("Core 10", "a"), ("Core 10", "b "), ("Core Plus 20", "c")],
                                  "cohort string, external_id string")
    path = os.path.join(scratch, "roster")
    write_csv(pack_roster(pairs, ["Core 10", "Core Plus 20", "Active 30"]), path)
    back = unpack_roster(read_wide_csv(spark, path), index_column="index")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in pairs.collect())


def test_snapshot_files_and_stream_agree(spark, scratch):
    folder = os.path.join(scratch, "drop")
    os.makedirs(folder)
    good = json.dumps({"headers": [], "resultLine": {"name": "Total", "values": [{"rawValue": 5.0}], "subLines": []}})
    newer = json.dumps({"headers": [], "resultLine": {"name": "Total", "values": [{"rawValue": 6.0}]}})
    files = {"allocation_20240105_00000.json.gz": [("P1", good), ("P2", "{bad")],
             "allocation_20240105_00000_retry.json.gz": [("P1", newer)],
             "allocation_20240112_00000.json.gz": [("P1", good)]}
    for name, recs in files.items():
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as fh:
            json.dump([{"portfolio_id": p, "payload": x} for p, x in recs], fh)
    batch = reporting.snapshot_load_run(spark, folder, os.path.join(scratch, "batch"))
    got = sorted((str(r.snapshot_dt), r.portfolio_id, r.root_value) for r in batch.collect())
    assert got == [("2024-01-05", "P1", 6.0), ("2024-01-12", "P1", 5.0)]
    one_day = read_snapshot_files(spark, folder, "2024-01-12")
    assert {r.file_name for r in one_day.collect()} == {"allocation_20240112_00000.json.gz"}
    stream = stream_snapshots.snapshot_stream_load(spark, folder, os.path.join(scratch, "s"),
                                                   os.path.join(scratch, "ckpt"))
    assert_same_rows(stream.toPandas(), batch.toPandas())


def test_damaged_snapshot_files_are_quarantined_and_stop_nothing(spark, scratch):
    """Made-up deliveries: intact, cut off halfway, cut off at once, not gzip at all, and without records."""
    folder = os.path.join(scratch, "drop")
    os.makedirs(folder)
    tree = {"resultLine": {"name": "Total", "values": [{"rawValue": 5.0}]}, "note": [os.urandom(9).hex() for _ in range(900)]}
    whole = gzip.compress(json.dumps([{"portfolio_id": f"P{i}", "payload": json.dumps(tree)} for i in range(3)]).encode())
    contents = {"00000": whole, "00001": whole[:len(whole) // 2], "00002": whole[:12], "00003": b"plain text", "00004": gzip.compress(b"[ ]\n")}
    for number, content in contents.items():
        with open(os.path.join(folder, f"allocation_20240105_{number}.json.gz"), "wb") as fh:
            fh.write(content)
    batch = reporting.snapshot_load_run(spark, folder, os.path.join(scratch, "batch"))
    stream = stream_snapshots.snapshot_stream_load(spark, folder, os.path.join(scratch, "s"), os.path.join(scratch, "ckpt"))
    for loaded, out in ((batch, "batch"), (stream, "s")):
        assert sorted((r.portfolio_id, r.file_name[20:25]) for r in loaded.collect()) == [(f"P{i}", "00000") for i in range(3)]
        bad = spark.read.parquet(os.path.join(scratch, out, "quarantine")).collect()
        assert sorted(r.file_name[20:25] for r in bad) == ["00001", "00002", "00003"]
        assert all("file" in r.reason and str(r.snapshot_dt) == "2024-01-05" for r in bad)


def _write_batches(spark, df, folder, key_days):
    """Made-up deliveries: one Parquet file per batch, modification times in arrival order."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(key_days):
        tmp = os.path.join(folder + "_tmp", str(i))
        part(df).coalesce(1).write.parquet(tmp)
        f = [n for n in os.listdir(tmp) if n.endswith(".parquet")][0]
        dest = os.path.join(folder, f"b{i:03d}.parquet")
        os.replace(os.path.join(tmp, f), dest)
        os.utime(dest, (1_700_000_000 + i, 1_700_000_000 + i))


def test_ledger_stream_equals_batch_ingest_with_late_and_repeated_rows(spark, sf001, scratch):
    from cohortlens.sources.tables import Tables
    from pyspark.sql import functions as F
    txn = Tables(spark, sf001).raw("txn").where(F.col("txn_dt") < F.lit("2022-09-01"))
    parts = [lambda df: df.where(F.col("loaded_ts") < F.lit("2022-08-01")),
             lambda df: df.where(F.col("loaded_ts") >= F.lit("2022-08-01")),
             lambda df: df.where(F.col("txn_id") % 10 == 0)]  # a repeated delivery of some rows
    drop = os.path.join(scratch, "drop")
    _write_batches(spark, txn, drop, parts)
    got = ledger.txn_stream_ingest(spark, drop, os.path.join(scratch, "ledger"), os.path.join(scratch, "ckpt"))
    assert_same_rows(got.toPandas(), deposits.txn_ingest(txn)[0].toPandas())
    # Restarting from the checkpoint processes nothing again.
    again = ledger.txn_stream_ingest(spark, drop, os.path.join(scratch, "ledger"), os.path.join(scratch, "ckpt"))
    assert again.count() == got.count()


def test_return_stream_replaces_stale_rows(spark, scratch):
    rows = [("P1", dt.date(2024, 1, 4), 0.1), ("P1", dt.date(2024, 1, 5), 0.21), ("P1", dt.date(2024, 1, 8), 0.3),
            ("P1", dt.date(2024, 1, 9), 0.31)]
    late = [("P1", dt.date(2024, 1, 6), -1.0)]  # a late -1 drops Saturday and the next observed row
    schema = SCHEMAS["twr"]
    df = spark.createDataFrame([(p, d_, v, dt.datetime(2024, 1, 10)) for p, d_, v in rows] +
                               [(p, d_, v, dt.datetime(2024, 2, 1)) for p, d_, v in late], schema)
    from pyspark.sql import functions as F
    drop = os.path.join(scratch, "drop")
    _write_batches(spark, df, drop, [lambda x: x.where(F.col("loaded_ts") < F.lit("2024-01-20")),
                                     lambda x: x.where(F.col("loaded_ts") >= F.lit("2024-01-20"))])
    got = stream_returns.twr_stream_business_day_returns(spark, drop, os.path.join(scratch, "w"),
                                                         os.path.join(scratch, "ckpt"))
    assert_same_rows(got.toPandas(), returns.business_day_returns(df).toPandas())


def test_topup_stream_equals_batch(spark, sf001, scratch):
    from cohortlens.sources.tables import Tables
    from pyspark.sql import functions as F
    t = Tables(spark, sf001)
    txn = t.raw("txn")
    drop = os.path.join(scratch, "drop")
    _write_batches(spark, txn, drop, [lambda x: x.where(F.col("loaded_ts") < F.lit("2023-01-01")),
                                      lambda x: x.where(F.col("loaded_ts") >= F.lit("2023-01-01"))])
    got = ledger.topup_check_stream(spark, drop, t.portfolio(), t.crm_account(), t.nav(), os.path.join(scratch, "w"),
                                    os.path.join(scratch, "ckpt"))
    want = deposits.weekly_topup_check(txn, t.portfolio(), t.crm_account(), t.nav())
    assert_same_rows(got.toPandas(), want.toPandas())


def test_nav_merge_is_idempotent_and_keeps_latest(spark, scratch):
    schema = SCHEMAS["nav"]
    first = spark.createDataFrame([("P1", dt.date(2024, 1, 2), Decimal("1.00"), dt.datetime(2024, 1, 3))], schema)
    later = spark.createDataFrame([("P1", dt.date(2024, 1, 2), Decimal("2.00"), dt.datetime(2024, 1, 9)),
                                   ("P1", dt.date(2024, 2, 2), Decimal("3.00"), dt.datetime(2024, 2, 3))], schema)
    tie = spark.createDataFrame([("P1", dt.date(2024, 1, 2), Decimal("9.00"), dt.datetime(2024, 1, 9))], schema)
    target = os.path.join(scratch, "nav")
    out = loads.nav_upsert(spark, [("a", first), ("b", later), ("b", later), ("c", tie)], target)
    assert sorted((str(r.dt), float(r.nav)) for r in out.collect()) == [("2024-01-02", 2.0), ("2024-02-02", 3.0)]
    again = loads.nav_upsert(spark, [("a", first), ("b", later), ("c", tie)], target)
    assert again.count() == 2


def test_topup_stream_resumes_and_applies_late_deliveries(spark, sf001, scratch):
    from cohortlens.sources.tables import Tables
    from pyspark.sql import functions as F
    t = Tables(spark, sf001)
    txn = t.raw("txn")
    drop, work, ckpt = (os.path.join(scratch, n) for n in ("drop", "w", "ckpt"))
    early = [lambda x: x.where(F.col("loaded_ts") < F.lit("2023-06-01"))]
    _write_batches(spark, txn, drop, early)
    ledger.topup_check_stream(spark, drop, t.portfolio(), t.crm_account(), t.nav(), work, ckpt)
    # The job stops; later deliveries (including rows for earlier weeks) land; it restarts on its checkpoint.
    late_dir = drop + "_late"
    _write_batches(spark, txn, late_dir, [lambda x: x.where(F.col("loaded_ts") >= F.lit("2023-06-01"))])
    for name in os.listdir(late_dir):
        os.replace(os.path.join(late_dir, name), os.path.join(drop, "late_" + name))
        os.utime(os.path.join(drop, "late_" + name), (1_800_000_000, 1_800_000_000))
    got = ledger.topup_check_stream(spark, drop, t.portfolio(), t.crm_account(), t.nav(), work, ckpt)
    want = deposits.weekly_topup_check(txn, t.portfolio(), t.crm_account(), t.nav())
    assert_same_rows(got.toPandas(), want.toPandas())


def test_dynamic_cohort_stream_equals_batch(spark, scratch):
    from cohortlens.sources.tables import Tables
    from cohortlens.streaming import cohorts as stream_cohorts
    from pyspark.sql import functions as F
    from tests.support import data_dir
    t = Tables(spark, data_dir("sf0.001"))
    listed = F.regexp_extract("file_name", r"_([0-9]{4}-[0-9]{2})-[0-9]{2}\.csv$", 1)
    member_parts = [lambda x: x.where(listed < F.lit("2023-01")), lambda x: x.where(listed >= F.lit("2023-01")),
                    lambda x: x.where(listed == F.lit(""))]
    members, rets = os.path.join(scratch, "m"), os.path.join(scratch, "r")
    _write_batches(spark, t.member_list(), members, member_parts)
    _write_batches(spark, t.raw("daily_return"), rets, [lambda x: x.where(F.col("dt") >= F.lit("2023-01-01")),
                                                         lambda x: x.where(F.col("dt") < F.lit("2023-01-01"))])
    got = stream_cohorts.dynamic_cohort_stream(spark, members, rets, t.nav(), t.portfolio(),
                                               os.path.join(scratch, "w"), os.path.join(scratch, "ckpt"))
    want = dynamic.dynamic_cohort_returns(spark, dynamic.membership_load(t.member_list()), t.daily_return(),
                                          t.nav(), t.portfolio())
    assert_same_rows(got.toPandas(), want.toPandas())
