"""A hand-derived day through every daily stage, the store and the weekly report.

Policy: budget 100,000 a day from 2020-02-01, horizon 2020-02-13, hold rate 0.01.
App names equal ids; wallets, users and hashes are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import d, transfer, ts, write_tables
from rewardledger.plans import settlement
from rewardledger.plans.weekly import Week
from rewardledger.policy import Policy
from rewardledger.sources.store import new_work_folder
from rewardledger.sources.tables import Tables

POLICY = Policy(daily_budget=100_000.0, program_start=dt.date(2020, 2, 1), horizon=dt.date(2020, 2, 13),
                hold_rate=0.01)

LEDGER = [  # time, app, type, source, destination, amount
    ("2020-02-01 09:00", "A", "earn", "oA", "u1", 100000.0),
    ("2020-02-01 10:00", "A", "create", "oA", "u2", 710.5),
    ("2020-02-02 09:00", "B", "earn", "oB", "u5", 50109.0),
    ("2020-02-03 01:00", "A", "other", "x", "hA", 5000.0),
    ("2020-02-03 02:00", "A", "other", "hA", "x", 25000.0),
    ("2020-02-03 03:00", "A", "other", "x", "hA", 10000.0),
    ("2020-02-03 04:00", "B", "other", "x", "hB", 1000.0),
    ("2020-02-03 05:00", "A", "spend", "u1", "oA", 600.0),
    ("2020-02-03 06:00", "A", "p2p", "u1", "u2", 400.0),
    ("2020-02-03 07:00", "A", "spend", "u2", "oA", 100.0),
    ("2020-02-03 08:00", "A", "spend", "u3", "oA", 10.0),
    ("2020-02-03 09:00", "A", "spend", "u4", "oA", 0.5),
    ("2020-02-03 10:00", "B", "spend", "u5", "oB", 9.5),
    ("2020-02-03 11:00", "B", "spend", "u6", "oB", 99.5),
    ("2020-02-03 12:00", "C", "spend", "u7", "oC", 1.0),
    ("2020-02-03 13:00", "kik", "spend", "u8", "oK", 500.0),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [transfer(date=ts(t).date(), time=ts(t), digital_service_id=app, digital_service_name=app, tx_type=k,
                     source=s, destination=dst, amount=a, tx_hash=f"t{i + 1:02d}")
            for i, (t, app, k, s, dst, a) in enumerate(LEDGER)]
    wallets = [{"digital_service_name": a, "wallet": f"h{a}", "purpose": "hold", "digital_service_id": a}
               for a in "ABC"]
    history = [("A", "A", 40000.0, 0.0, 20000.0, 60000.0, d("2020-02-01")),
               ("B", "B", 30000.0, 0.0, 10000.0, 40000.0, d("2020-02-02"))]
    folder = write_tables(
        spark, transfers=rows, developer_wallets=wallets,
        opening_balances=[], track_proportions=[(d("2020-02-03"), 0.25, 0.25, 0.5)],
        carryover_additions=[(d("2020-02-03"), 100000.0), (d("2020-02-04"), 999.0)],
        legacy_payouts=[("A", 13000.0)], payout_history=history,
        app_directory=[("A", "wA", "Ann", "a@example.com"), ("B", "wB", None, None), ("C", "wC", "Cy", None)],
        payout_deductions=[])
    store = settlement.payout_store(spark, new_work_folder(spark, "golden"))
    closing = [(f"h{a}", d("2020-02-02"), bal, bal, a, a) for a, bal in (("A", 100000.0), ("B", 20000.0),
                                                                          ("C", 5000.0))]
    seed = spark.createDataFrame(closing, "wallet string, date date, min_balance double, "
                                          "end_of_day_balance double, digital_service_name string, "
                                          "digital_service_id string")
    store.replace_day("holding", seed, d("2020-02-02"))
    final = settlement.settle_day_job(spark, Tables(spark, folder), store, d("2020-02-03"), POLICY)
    return folder, store, {r["digital_service_id"]: r for r in final.collect()}


def test_final_payouts(golden):
    _, _, final = golden
    assert sorted(final) == ["A", "B", "C"]
    expect = {"A": (18000.0, 553.33, 33333.33, 51886.67), "B": (9000.0, 376.67, 26666.67, 36043.33),
              "C": (3000.0, 0.0, 0.0, 3000.0)}
    for app, (s, h, b, t) in expect.items():
        r = final[app]
        assert r["spend_payout"] == pytest.approx(s, abs=0.01)
        assert r["hold_payout"] == pytest.approx(h, abs=0.01)
        assert r["buy_payout"] == pytest.approx(b, abs=0.01)
        assert r["total_payout"] == pytest.approx(t, abs=0.01)
    assert sum(r["total_payout"] for r in final.values()) == pytest.approx(90930.0, abs=1e-6)


def test_daily_facts(golden):
    _, store, _ = golden
    day = d("2020-02-03")
    buckets = {r["digital_service_id"]: r for r in store.read_day("spender_buckets", day).collect()}
    assert sorted(buckets) == ["A", "B", "C"]
    assert [buckets["A"][c] for c in ("das", "s1_9", "s10_99", "s100_999", "s1000")] == [4, 0, 1, 1, 1]
    assert (buckets["A"]["max_payout_feb_onwards"], buckets["A"]["max_payout_jan"]) == (48000, 60000)
    assert (buckets["B"]["max_payout_feb_onwards"], buckets["B"]["max_payout_jan"]) == (9000, 30000)
    holding = {r["wallet"]: (r["min_balance"], r["end_of_day_balance"])
               for r in store.read_day("holding", day).collect()}
    assert holding == {"hA": (80000.0, 90000.0), "hB": (20000.0, 21000.0), "hC": (5000.0, 5000.0)}
    demand = {r["digital_service_id"]: (r["earn_minus_spends"], r["buy_demand"])
              for r in store.read_day("buy_demand", day).collect()}
    assert demand["A"] == (100000.0, 80000.0)
    assert demand["B"] == (50000.0, 40000.0)
    assert demand["C"] == (-1.0, -1.0)
    pre = {r["digital_service_id"]: r for r in store.read_day("payouts_pre_cap", day).collect()}
    assert pre["A"]["hold_payout"] == pytest.approx(730.0)
    assert pre["B"]["hold_payout"] == pytest.approx(200.0)
    assert pre["A"]["buy_payout"] == pytest.approx(40000.0)
    assert sum(r["total_payout"] for r in pre.values()) == pytest.approx(90930.0)


def test_next_day_pool(spark, golden):
    folder, store, _ = golden
    from rewardledger.operators import budget
    history = Tables(spark, folder).payout_history.unionByName(store.read("payouts"))
    pool = budget.carryover_pool(history, Tables(spark, folder).carryover_additions, d("2020-02-04"),
                                 d("2020-02-04"), POLICY).collect()[0]["carryover_total"]
    assert pool == pytest.approx(210069.0, abs=1e-6)


def test_weekly_report_of_the_golden_day(spark, golden):
    folder, store, _ = golden
    week = Week(spark, folder, d("2020-02-23"), POLICY,
                payouts=Tables(spark, folder).payout_history.unionByName(store.read("payouts")))
    assert (week.first, week.last) == (d("2020-02-02"), d("2020-02-08"))
    board = [(r["app"], float(r["pay"])) for r in week.leaderboard().orderBy("rank").collect()]
    assert board == [("B", 76043.33), ("A", 51886.67), ("C", 3000.0)]
    manifest = week.manifest("GSOURCE", 7).collect()
    assert [(m["batch"], m["sequence"], m["fee"], len(m["payments"])) for m in manifest] == [(0, 8, 300, 3)]
    doc = week.leaderboard_document().collect()[0]
    assert doc["config"]["start_date"] == "2020-02-02" and doc["config"]["end_date"] == "2020-02-08"
    assert [x["rank"] for x in doc["data"]] == [1, 2, 3]
    assert week.totals().where(F.col("digital_service_id") == "B").collect()[0]["wallet"] == "wB"
