"""Jobs run again over inputs that have changed, or that start late or empty."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from oracle import compare_frames
from pyspark.sql import functions as F

from rewardledger.plans import ledger, rules, settlement
from rewardledger.sources.store import new_work_folder
from rewardledger.streaming import jobs

DAY = dt.date(2020, 2, 1)


@pytest.fixture
def tables(spark, sf0001, tmp_path):
    """A folder with the small tables, and a function that replaces its ledger."""
    for name in os.listdir(sf0001):
        if name != "transfers.parquet":
            os.symlink(f"{sf0001}/{name}", tmp_path / name)
    whole = spark.read.parquet(f"{sf0001}/transfers.parquet")

    def replace(condition) -> str:
        whole.where(condition).write.mode("overwrite").parquet(f"{tmp_path}/transfers.parquet")
        return str(tmp_path)

    return replace


def test_second_run_sees_changed_ledger(spark, tables):
    folder = tables(F.lit(True))
    paid = settlement.settle_day(spark, folder).where("spend_payout > 0").first()["digital_service_id"]
    before = rules.merge_tracks(spark, folder).where(F.col("date") == DAY).where(F.col("digital_service_id") == paid)
    assert before.agg(F.sum("spend_payout")).first()[0] > 0
    tables((F.col("date") != DAY) | (F.col("digital_service_id") != paid))
    again = settlement.settle_day(spark, folder).where(F.col("digital_service_id") == paid)
    assert (again.agg(F.sum("spend_payout")).first()[0] or 0) == 0
    lazy = rules.merge_tracks(spark, folder).where(F.col("date") == DAY).where(F.col("digital_service_id") == paid)
    assert (lazy.agg(F.sum("spend_payout")).first()[0] or 0) == 0


def test_days_settled_one_by_one_equal_the_range(spark, sf0001):
    one_by_one = new_work_folder(spark, "days")
    days = [DAY + dt.timedelta(days=k) for k in range(3)]
    for day in days:
        settlement.settle_day(spark, sf0001, day, out=one_by_one)
    got = settlement.payout_store(spark, one_by_one).read("payouts")
    assert compare_frames(got, settlement.settle_range(spark, sf0001, days[0], days[-1]), rel=1e-9) == []


def test_roll_continues_from_the_stored_day(spark, sf0001):
    folder = new_work_folder(spark, "roll")
    whole = ledger.roll_holdings(spark, sf0001)
    ledger.roll_holdings(spark, sf0001, out=folder)
    assert compare_frames(ledger.roll_holdings(spark, sf0001, start=DAY, out=folder), whole, rel=1e-9) == []
    with pytest.raises(ValueError, match="no holding is stored"):
        ledger.roll_holdings(spark, sf0001, start=DAY, out=new_work_folder(spark, "roll"))


def test_streamed_holdings_of_a_late_and_of_an_empty_ledger(spark, tables):
    for condition in (F.col("date") >= dt.date(2020, 1, 10), F.lit(False)):
        folder = tables(condition)
        assert compare_frames(jobs.stream_roll_holdings(spark, folder), ledger.roll_holdings(spark, folder), rel=1e-9) == []


def test_streams_of_an_empty_ledger_are_empty(spark, tables):
    folder = tables(F.lit(False))
    for job in (jobs.stream_active_apps, jobs.stream_spender_tiers, jobs.stream_app_net_flow, jobs.stream_daily_app_activity, jobs.stream_ledger_quality):
        assert job(spark, folder).count() == 0
