"""Streamed views equal their batch queries for any batching, lateness and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import compare_frames
from rewardledger.plans import ledger, settlement
from rewardledger.sources.store import new_work_folder
from rewardledger.sources.tables import Tables
from rewardledger.streaming import jobs
from rewardledger.streaming.incremental import IncrementalView


@pytest.fixture(scope="module")
def arrival_files(spark, sf0001):
    """The ledger split into four files; later files carry rows of earlier days, and
    one file repeats rows of another (late and repeated deliveries)."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    rows = Tables(spark, sf0001).transfers.withColumn("_k", F.abs(F.hash("tx_hash", "time", "destination")) % 4)
    for k in range(4):
        part = rows.where(F.col("_k") == k).drop("_k")
        if k == 3:
            part = part.unionByName(rows.where(F.col("_k") == 0).drop("_k").limit(5))
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "staging", f"f{k}"))
    files = []
    for k in range(4):
        src = [f for f in os.listdir(os.path.join(folder, "staging", f"f{k}")) if f.endswith(".parquet")][0]
        files.append((os.path.join(folder, "staging", f"f{k}", src), f"part-{k}.parquet"))
    return folder, files


def _publish(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for src, name in files[:upto]:
        target = os.path.join(folder, name)
        if not os.path.exists(target):
            with open(src, "rb") as fin, open(target, "wb") as fout:
                fout.write(fin.read())



def inputs_from_jobs(spark, folder):
    """Settlement inputs put together from the jobs for their single parts."""
    key = ["date", "digital_service_id"]
    names = ledger.exclude_apps(spark, folder).groupBy(*key).agg(F.max("digital_service_name").alias("kept"))
    held = ledger.roll_holdings(spark, folder).groupBy(*key).agg(F.max("digital_service_name").alias("held"))
    outflow = ledger.lifetime_net_outflow(spark, folder).join(ledger.eligible_apps(spark, folder), key, "left_semi").select(*key, "earn_minus_spends")
    holdings = ledger.app_holdings(spark, folder).select(*key, F.col("min_balance").alias("holdings"))
    rows = ledger.active_apps(spark, folder)
    for part in (names, held, ledger.spend_claims(spark, folder), holdings, outflow):
        rows = rows.join(part, key, "left")
    return rows.select(*key, F.coalesce("kept", "held").alias("digital_service_name"), F.coalesce("claim", F.lit(0)).alias("spend_claim"), "holdings", "earn_minus_spends")


def test_interrupted_batch_counts_once(spark):
    """A batch that runs again after a stop starts from the state before it, also if it had written its own."""
    view = IncrementalView(spark, new_work_folder(spark, "replayed"), lambda rows: rows.groupBy("date", "app").agg(F.count("*").alias("rows")),
                           {"rows": F.sum}, lambda rows, _: rows)
    batches = [[("2020-01-01", "a"), ("2020-01-02", "a"), (None, "a")], [("2020-01-01", "a"), ("2020-01-01", "b"), (None, "a")], [("2020-01-01", "a")]]
    for number in (0, 0, 1, 1, 1, 2, 2):
        rows = spark.createDataFrame(batches[number], "date string, app string").withColumn("date", F.col("date").cast("date"))
        view._handle(rows, number)
    found = spark.read.parquet(view.output_path).select(F.col("date").cast("string"), "app", "rows").collect()
    assert {(r[0], r[1]): r[2] for r in found} == {("2020-01-01", "a"): 3, ("2020-01-01", "b"): 1, ("2020-01-02", "a"): 1, (None, "a"): 2}


def test_a_day_settles_from_streamed_inputs(spark, sf0001):
    inputs = jobs.stream_settlement_inputs(spark, sf0001)
    for ds in ("2020-02-01", "2020-02-15"):
        assert compare_frames(settlement.settle_inputs(spark, sf0001, inputs, ds), settlement.settle_day(spark, sf0001, ds)) == []
