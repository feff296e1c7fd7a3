"""Laws of the day-by-day replay: it equals settling each day in order, resumes
without redoing or doubling days, and reruns replace only their own day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import d, transfer, ts, write_tables
from oracle import compare_frames
from rewardledger.plans import settlement
from rewardledger.policy import DEFAULT_POLICY as P
from rewardledger.sources.store import new_work_folder
from rewardledger.sources.tables import Tables

START, END = dt.date(2020, 2, 1), dt.date(2020, 2, 4)


@pytest.fixture(scope="module")
def full_range(spark, sf0001):
    root = new_work_folder(spark, "range-test")
    out = settlement.settle_range(spark, sf0001, START, END, out=root)
    return root, out.cache()


def test_range_equals_days_in_order(spark, sf0001, full_range):
    _, ranged = full_range
    tables = Tables(spark, sf0001)
    history = tables.payout_history
    for offset in range((END - START).days + 1):
        ds = START + dt.timedelta(days=offset)
        store = settlement.payout_store(spark, new_work_folder(spark, "day-test"))
        own = ranged.where(F.col("date") < F.lit(ds))
        day = settlement.settle_day_job(spark, tables, store, ds, P, history=history.unionByName(own))
        assert compare_frames(day, ranged.where(F.col("date") == F.lit(ds))) == []


def test_resume_after_interruption(spark, sf0001, full_range):
    _, ranged = full_range
    root = new_work_folder(spark, "resume-test")
    settlement.settle_range(spark, sf0001, START, START + dt.timedelta(days=1), out=root)
    store = settlement.payout_store(spark, root)
    # An interrupted third day: a partial final-payouts write without its completion record.
    partial = store.read_day("payouts", START).limit(2).withColumn("date", F.lit(START + dt.timedelta(days=2)))
    store.replace_day("payouts", partial, START + dt.timedelta(days=2))
    resumed = settlement.resume_settlement(spark, sf0001, START, END, out=root)
    assert compare_frames(resumed, ranged) == []
    again = settlement.resume_settlement(spark, sf0001, START, END, out=root)
    assert compare_frames(again, ranged) == []
    assert store.read("_days").count() == (END - START).days + 1


def test_rerun_replaces_only_its_day(spark, sf0001):
    root = new_work_folder(spark, "rerun-test")
    ds = dt.date(2020, 1, 20)
    first = settlement.rerun_settled_day(spark, sf0001, ds, out=None)
    history = Tables(spark, sf0001).payout_history
    assert compare_frames(first.where(F.col("date") != F.lit(ds)), history.where(F.col("date") != F.lit(ds))) == []
    store = settlement.payout_store(spark, root)
    store.write_table("payouts", history)
    settlement.rerun_settled_day(spark, sf0001, ds, out=root)
    once = store.read("payouts").cache()
    once.count()
    settlement.rerun_settled_day(spark, sf0001, ds, out=root)
    assert compare_frames(store.read("payouts"), once) == []


def test_settle_day_of_empty_day_leaves_it_empty(spark, sf0001):
    root = new_work_folder(spark, "empty-day")
    store = settlement.payout_store(spark, root)
    stale = Tables(spark, sf0001).payout_history.limit(3).withColumn("date", F.lit(dt.date(2020, 2, 15)))
    store.replace_day("payouts", stale, dt.date(2020, 2, 15))
    out = settlement.settle_day(spark, sf0001, dt.date(2020, 2, 15), out=root)
    assert out.count() == 0
    assert store.read_day("payouts", dt.date(2020, 2, 15)).count() == 0


def test_trajectory_matches_pool_definition(spark, sf0001, full_range):
    root, ranged = full_range
    from rewardledger.operators import budget
    tables = Tables(spark, sf0001)
    trajectory = settlement.carryover_trajectory(spark, sf0001, START, END, out=root)
    history = tables.payout_history.unionByName(ranged)
    pool = budget.carryover_pool(history, tables.carryover_additions, START, END, P)
    want = pool.join(ranged.groupBy("date").agg(F.sum("total_payout").alias("paid"),
                                                F.count("*").alias("apps_paid")), "date", "left").select(
        "date", "carryover_total", F.coalesce("paid", F.lit(0.0)).alias("paid"),
        F.coalesce("apps_paid", F.lit(0)).alias("apps_paid"))
    assert compare_frames(trajectory, want, rel=1e-9) == []


def test_replay_under_another_policy(spark):
    """Two apps on one day, worked out by hand for a budget of 400 million and a share cap from 0.4 to 0.6."""
    day = d("2020-02-01")
    rows = [transfer(date=day, time=ts("2020-02-01T10:00:00"), tx_hash=f"t{k}", source=source, destination=to, amount=amount,
                     tx_type=kind, digital_service_id=app, digital_service_name=app.upper())
            for k, (app, kind, source, to, amount) in enumerate([
                ("a", "spend", "u1", "wa", 2e3), ("a", "spend", "u2", "wa", 2e3), ("a", "spend", "u3", "wa", 2e3), ("b", "spend", "u1", "wb", 2e3),
                ("a", "earn", "wa", "u9", 5e8 + 6e3), ("b", "earn", "wb", "u9", 3e8 + 2e3)])]
    folder = write_tables(spark, transfers=rows, track_proportions=[(day, 0.9, 0.1, 0.0)])
    paid = {r["digital_service_id"]: r for r in settlement.replay_with_policy(spark, folder, day, day).collect()}
    # Spend: 90,000 and 30,000; a share of 0.75 is cut to 0.4 + 0.35 / 0.6 * 0.2 of the 120,000.
    assert [paid[a]["spend_payout"] for a in "ab"] == pytest.approx([62_000, 58_000])
    # Buy: 500 and 300 million share 0.3 of the budget; 0.625 is cut to 0.475 of the 120 million.
    assert [paid[a]["buy_payout"] for a in "ab"] == pytest.approx([57e6, 63e6])


def test_restating_twice_changes_nothing(spark, sf0001):
    root, start = new_work_folder(spark, "restate-test"), dt.date(2020, 1, 30)
    first = {r["digital_service_id"]: r for r in settlement.restate_payouts(spark, sf0001, start, out=root).collect()}
    history = Tables(spark, sf0001).payout_history
    paid = history.where(F.col("date") >= F.lit(start)).groupBy("digital_service_id").agg(F.sum("total_payout").alias("paid")).collect()
    assert {r["digital_service_id"]: r["paid"] for r in paid} == pytest.approx({k: r["paid"] for k, r in first.items() if r["paid"]})
    kept = settlement.payout_store(spark, root).read("payouts").where(F.col("date") < F.lit(start))
    assert compare_frames(kept, history.where(F.col("date") < F.lit(start))) == []
    again = settlement.restate_payouts(spark, sf0001, start, out=root).collect()
    assert {r["digital_service_id"]: r["restated"] for r in again} == pytest.approx({k: r["restated"] for k, r in first.items() if r["restated"]})
    assert all(abs(r["adjustment"]) < 1e-6 for r in again)


def test_day_without_split_pays_nothing(spark, sf0001):
    root = new_work_folder(spark, "no-split")
    day = dt.date(2020, 2, 15)
    settlement.settle_range(spark, sf0001, dt.date(2020, 2, 14), day, out=root)
    store = settlement.payout_store(spark, root)
    assert store.read_day("payouts_pre_cap", day).count() == 0
    assert store.read_day("payouts", day).count() == 0
    record = store.read_day("_days", day).collect()
    assert len(record) == 1 and record[0]["apps_paid"] == 0 and record[0]["paid"] == 0.0
    assert store.read_day("payouts", dt.date(2020, 2, 14)).count() > 0
