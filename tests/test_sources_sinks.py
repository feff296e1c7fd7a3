"""Typed reads, reloads and the published weekly files (exact round trips)."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import compare_frames
from rewardledger.plans import ledger, weekly
from rewardledger.sources.store import new_work_folder
from rewardledger.sources.tables import SchemaMismatch, Tables


def test_mistyped_or_missing_column_fails_the_load(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="bad-")
    good = Tables(spark, sf0001).transfers
    good.withColumn("amount", F.col("amount").cast("string")).write.parquet(f"{folder}/transfers.parquet")
    with pytest.raises(SchemaMismatch):
        ledger.load_ledger(spark, folder)
    folder2 = tempfile.mkdtemp(prefix="bad-")
    good.drop("tx_hash").write.parquet(f"{folder2}/transfers.parquet")
    with pytest.raises(SchemaMismatch):
        Tables(spark, folder2).transfers


def test_reloading_the_ledger_replaces_dates(spark, sf0001):
    out = new_work_folder(spark, "ledger-test")
    first = ledger.load_ledger(spark, sf0001, out=out).cache()
    first.count()
    again = ledger.load_ledger(spark, sf0001, out=out)
    assert compare_frames(again, first) == []
    raw = Tables(spark, sf0001).transfers
    assert first.agg(F.sum("rows")).collect()[0][0] == raw.count()


def test_weekly_files_round_trip(spark, sf0001):
    out = new_work_folder(spark, "weekly-test")
    ds = dt.date(2020, 2, 9)
    totals = weekly.weekly_report(spark, sf0001, ds, out=out).cache()
    totals.count()
    root = f"{out}/{ds.isoformat()}".removeprefix("file:")
    csv_files = glob.glob(f"{root}/payout_csv/*.csv")
    assert len(csv_files) == 1
    sheet = spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).schema(weekly.payout_csv(spark, sf0001, ds).schema).csv(csv_files[0])
    assert compare_frames(sheet, weekly.payout_csv(spark, sf0001, ds)) == []
    doc_files = glob.glob(f"{root}/leaderboard_json/part-*")
    text = "".join(open(f).read() for f in doc_files).strip()
    doc = json.loads(text)
    assert doc["config"] == {"start_date": "2020-01-19", "end_date": "2020-01-25"}
    board = weekly.leaderboard(spark, sf0001, ds).orderBy("rank").collect()
    assert [(x["rank"], x["app"], x["pay"]) for x in doc["data"]] == [
        (r["rank"], r["app"], float(r["pay"])) for r in board]
    batches = sorted(os.path.basename(p) for p in glob.glob(f"{root}/batch_manifests/batch=*"))
    assert batches == [f"batch={b}" for b in sorted({r["batch"] for r in
                                                     weekly.payment_batches(spark, sf0001, ds).collect()})]
    before = sorted(glob.glob(f"{root}/**/*", recursive=True))
    again = weekly.weekly_report(spark, sf0001, ds, out=out)
    assert compare_frames(again, totals) == []
    assert len(sorted(glob.glob(f"{root}/**/*", recursive=True))) == len(before)


def test_single_outputs_are_written_and_replaced(spark, sf0001):
    out, ds = new_work_folder(spark, "single-outputs"), dt.date(2020, 2, 9)
    root = f"{out}/{ds.isoformat()}".removeprefix("file:")
    for _ in range(2):
        totals = weekly.weekly_totals(spark, sf0001, ds, out=out)
        assert compare_frames(spark.read.parquet(f"{root}/snapshots/total_payouts"), totals) == []
        sheet = weekly.payout_csv(spark, sf0001, ds, out=out)
        (written,) = glob.glob(f"{root}/payout_csv/*.csv")
        assert spark.read.option("header", True).csv(written).count() == sheet.count() == totals.count()
        (doc,) = weekly.leaderboard_json(spark, sf0001, ds, out=out).collect()
        assert "".join(open(f).read() for f in glob.glob(f"{root}/leaderboard_json/part-*")).strip() == doc["doc"]
        batches = weekly.batch_manifest(spark, sf0001, ds, out=out).count()
        assert len(glob.glob(f"{root}/batch_manifests/batch=*/*.json")) == batches
    weekly.payout_workbook(spark, sf0001, ds, out=out)
    sheets = [open(f).readline().strip() for f in glob.glob(f"{root}/workbook/*/*.csv")]
    assert len(sheets) == len(weekly.SHEETS) and not any("email" in s or "contact" in s for s in sheets)


def test_bundle_lists_only_complete_editions(spark, sf0001, monkeypatch):
    out, ds = new_work_folder(spark, "bundle-test"), dt.date(2020, 2, 9)
    first = weekly.publish_report_bundle(spark, sf0001, ds, out=out).collect()
    (edition,) = {r["path"].partition("/edition-")[2].partition("/")[0] for r in first}
    folder = f"{out}/{ds.isoformat()}/edition-{edition}".removeprefix("file:")
    there = {p for p in glob.glob(f"{folder}/*") + glob.glob(f"{folder}/snapshots/*") if not p.endswith("/snapshots")}
    assert {r["path"].removeprefix("file:") for r in first} == there
    assert all(r["rows"] > 0 for r in first)

    def fail(*_):
        raise OSError("no space left")

    monkeypatch.setattr(weekly.WeekFiles, "batch_manifest", fail)
    with pytest.raises(OSError):
        weekly.publish_report_bundle(spark, sf0001, ds, out=out)
    assert sorted(weekly.latest_bundle(spark, out, ds).collect()) == sorted(first)
