"""A corrected ledger: stored facts end up as if they had been computed from it, and only what changed is written."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from oracle import compare_frames
from rewardledger.plans import corrections, ledger
from rewardledger.sources.store import new_work_folder, stored


def facts_from_jobs(spark, folder):
    key = ["date", "digital_service_id"]
    parts = [("spend_claim", ledger.spend_claims(spark, folder), "claim"), ("holdings", ledger.app_holdings(spark, folder), "min_balance"),
             ("earn_minus_spends", ledger.lifetime_net_outflow(spark, folder), "earn_minus_spends")]
    return {(r[0], r[1], name): r[2] for name, rows, value in parts for r in rows.select(*key, F.col(value).cast("double")).collect()}


def test_repair_lists_every_changed_fact(spark, data_dir):
    delivered = os.path.join(data_dir, "odd")
    repaired = tempfile.mkdtemp(prefix="repaired-")
    for name in ("developer_wallets", "opening_balances"):
        os.symlink(os.path.join(delivered, f"{name}.parquet"), os.path.join(repaired, f"{name}.parquet"))
    ledger.repair_ledger(spark, delivered).write.parquet(os.path.join(repaired, "transfers.parquet"))
    old, new = facts_from_jobs(spark, delivered), facts_from_jobs(spark, repaired)
    want = {k: (old.get(k), new.get(k)) for k in old.keys() | new.keys()}
    want = {k: v for k, v in want.items() if (v[0] is None) != (v[1] is None) or v[0] is not None and abs(v[0] - v[1]) >= 0.005}
    out = new_work_folder(spark, "repair-test")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in corrections.apply_ledger_repair(spark, delivered, out=out).collect()}
    assert got.keys() == want.keys() and len(got) > 0
    for k, values in got.items():
        assert [v is None or round(v, 3) for v in values] == [v is None or round(v, 3) for v in want[k]]
    assert corrections.apply_ledger_repair(spark, delivered, out=out).count() == 0


def test_repaired_days_are_not_written_twice(spark, sf0001):
    out = new_work_folder(spark, "taken-days")
    corrections.apply_ledger_repair(spark, sf0001, out=out)
    kept = corrections.StoredFacts(spark, sf0001, out).tables()
    assert len(os.listdir(f"{out}/ledger/transfers".removeprefix("file:"))) == 2
    assert compare_frames(kept.transfers, ledger.repair_ledger(spark, sf0001)) == []


def test_one_changed_day_moves_later_holdings_alone(spark, sf0001):
    kept = corrections.StoredFacts(spark, sf0001, new_work_folder(spark, "one-day"))
    rows = ledger.Tables(spark, sf0001).transfers
    kept.load(rows)
    day = F.col("date") == F.lit("2020-03-20").cast("date")
    before, files = kept.store.read("holding").cache(), kept.store.days("holding")
    before.count()
    fewer = rows.where(~day | (F.col("amount") < 50))
    assert {d.isoformat() for d in kept.correct(fewer)} == {"2020-03-20"}
    assert kept.store.days("holding") == files
    earlier = "date < DATE '2020-03-20'"
    assert compare_frames(kept.store.read("holding").where(earlier), before.where(earlier)) == []
    folder = tempfile.mkdtemp(prefix="fewer-")
    for name in ("developer_wallets", "opening_balances"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    fewer.write.parquet(os.path.join(folder, "transfers.parquet"))
    assert compare_frames(kept.store.read("holding"), ledger.roll_holdings(spark, folder)) == []
    assert kept.correct(fewer) == set()
