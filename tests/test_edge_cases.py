"""Boundary cases of the payout rules, on small frames built in the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import d, transfer, ts
from rewardledger import schemas
from rewardledger.operators import allocation, hold, payments, report, spend
from rewardledger.plans.payouts import check_run_day
from rewardledger.policy import DEFAULT_POLICY as P


def _totals(spark, day, amounts):
    rows = [(day, "A", "A", f"u{i}", float(a)) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, "date date, digital_service_id string, digital_service_name string, "
                                       "source string, amount double")


def test_tier_edges_and_cutover(spark):
    amounts = [0.99, 1, 9.99, 10, 100, 1000]
    jan = spend.spender_buckets(spend.spender_tiers(_totals(spark, d("2020-01-31"), amounts), P), P)
    feb = spend.spender_buckets(spend.spender_tiers(_totals(spark, d("2020-02-01"), amounts), P), P)
    row = jan.collect()[0]
    assert [row[c] for c in ("das", "s1_9", "s10_99", "s100_999", "s1000")] == [6, 2, 1, 1, 1]
    assert row["max_payout_feb_onwards"] == 54000
    claims = {r["date"]: r["claim"] for r in spend.spend_claims(jan.unionByName(feb), P).collect()}
    assert claims == {d("2020-01-31"): 90000, d("2020-02-01"): 54000}


def test_blocklist_drops_unlabelled_rows(spark):
    rows = [transfer(date=d("2020-01-02"), digital_service_id=i, digital_service_name=n, tx_type="spend",
                     source="u", amount=5.0)
            for i, n in (("A", None), (None, "A"), ("kik", "x"), ("Kik", "Kik"), ("B", "TestApp"))]
    ledger = spark.createDataFrame([tuple(r.values()) for r in rows], schemas.TRANSFERS)
    kept = [r["digital_service_id"] for r in spend.spender_totals(ledger, P).collect()]
    assert kept == ["Kik"]


def _claims(spark, values, day="2020-02-03"):
    return spark.createDataFrame([(d(day), f"app{i}", v) for i, v in enumerate(values)],
                                 "date date, digital_service_id string, claim double")


def _budgets(spark, cap, day="2020-02-03"):
    return spark.createDataFrame([(d(day), cap, cap, cap)],
                                 "date date, spend_max_payout double, hold_max_payout double, buy_max_payout double")


def test_pro_rata_cap(spark):
    out = allocation.allocate(_claims(spark, [30.0, 10.0]), _budgets(spark, 20.0), "hold")
    assert sorted(r["hold_payout"] for r in out.collect()) == [5.0, 15.0]
    under = allocation.allocate(_claims(spark, [3.0, 1.0]), _budgets(spark, 20.0), "hold")
    assert sorted(r["hold_payout"] for r in under.collect()) == [1.0, 3.0]


def test_inactive_claims_count_in_the_total(spark):
    active = spark.createDataFrame([(d("2020-02-03"), "app0")], "date date, digital_service_id string")
    out = allocation.allocate(_claims(spark, [60.0, 40.0]), _budgets(spark, 50.0), "spend", active).collect()
    assert [(r["digital_service_id"], r["spend_payout"]) for r in out] == [("app0", 30.0)]


def _capped(spark, values):
    rows = [(f"app{i}", f"app{i}", v, 0.0, 0.0, v, d("2020-02-03")) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schemas.PAYOUTS)
    return [r["spend_payout"] for r in allocation.cap_dominant_share(df, P).orderBy("digital_service_id").collect()]


@pytest.mark.parametrize("values, expected", [
    ([50.0, 30.0, 20.0], [50.0, 30.0, 20.0]),
    ([90.0, 10.0], [63.333333, 36.666667]),
    ([0.0, 0.0], [0.0, 0.0]),
    ([90.0, 0.0], [60.0, 0.0]),
])
def test_share_cap(spark, values, expected):
    assert _capped(spark, values) == pytest.approx(expected, abs=1e-6)


def test_share_cap_keeps_track_total_and_ceiling(spark):
    values = [1000.0, 120.0, 80.0, 0.5]
    got = _capped(spark, values)
    assert sum(got) == pytest.approx(sum(values))
    assert max(got) <= 2 / 3 * sum(values) + 1e-9


def test_capped_holdings_null_without_history(spark):
    holdings = spark.createDataFrame([(d("2020-01-02"), "A", "A", 500.0), (d("2020-01-03"), "A", "A", -500.0)],
                                     "date date, digital_service_id string, digital_service_name string, "
                                     "min_balance double")
    prior = spark.createDataFrame([], "date date, digital_service_id string, prior_payout double")
    got = {r["date"]: r["min_balance"] for r in hold.capped_holdings(holdings, prior).collect()}
    assert got == {d("2020-01-02"): None, d("2020-01-03"): -500.0}


def test_self_transfer_and_misdated_leg(spark):
    rows = [transfer(date=d("2020-01-01"), time=ts("2020-01-01 10:00"), source="w", destination="w", amount=40.0,
                     tx_hash="h1"),
            transfer(date=d("2020-01-01"), time=ts("2020-01-02 00:30"), source="w", destination="x", amount=30.0,
                     tx_hash="h2")]
    ledger = spark.createDataFrame([tuple(r.values()) for r in rows], schemas.TRANSFERS)
    tracked = spark.createDataFrame([("w",)], "wallet string")
    changes = hold.wallet_day_changes(hold.balance_steps(hold.wallet_legs(ledger, tracked)), P)
    seed = spark.createDataFrame([("w", d("2019-12-31"), 100.0, 100.0, "A", "A")], schemas.HOLDING)
    rolled = hold.roll_holdings(seed, changes, d("2020-01-01"), d("2020-01-02")).orderBy("date").collect()
    assert [(r["date"], r["min_balance"], r["end_of_day_balance"]) for r in rolled] == [
        (d("2020-01-01"), 70.0, 70.0), (d("2020-01-02"), 70.0, 70.0)]


def test_busy_wallet_slices_equal_one_window(spark):
    """Running balances over many time slices equal a single ordered sum."""
    base = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("w", d("2020-01-01"), base + dt.timedelta(seconds=7 * i), f"h{i % 3}", float((i * 37) % 11 - 5))
            for i in range(2000)]
    steps = spark.createDataFrame(rows, "wallet string, date date, time timestamp, tx_hash string, amount double")
    got = hold.running_balance(steps, P.replace(balance_slice_seconds=60)).orderBy("time", "tx_hash").collect()
    running, want = 0.0, []
    for r in sorted(rows, key=lambda r: (r[2], r[3])):
        running += r[4]
        want.append(running)
    assert [g["balance"] for g in got] == want
    day = hold.wallet_day_changes(steps, P.replace(balance_slice_seconds=60)).collect()[0]
    assert (day["low"], day["net"]) == (min(want), want[-1])


@pytest.mark.parametrize("payees, sizes", [(12, [12]), (13, [13]), (25, [25]), (26, [25, 1]), (60, [25, 35])])
def test_payment_batches_are_disjoint(spark, payees, sizes):
    rows = [(f"app{i:03d}", f"w{i}", 1.0) for i in range(payees)]
    instr = spark.createDataFrame(rows, "digital_service_id string, destination string, amount double")
    batches = payments.payment_batches(instr, 25)
    got = [r["n"] for r in batches.groupBy("batch").agg(F.count("*").alias("n")).orderBy("batch").collect()]
    assert got == sizes
    assert batches.select("digital_service_id").distinct().count() == payees


def test_deduction_after_rounding(spark):
    totals = spark.createDataFrame([("A", 100.456, "wA"), ("B", 2.675, "wB"), ("C", 1.0, None)],
                                   "digital_service_id string, total_payout double, wallet string")
    deductions = spark.createDataFrame([("A", 10.0)], "digital_service_id string, amount double")
    got = {r["digital_service_id"]: float(r["amount"])
           for r in payments.payment_instructions(totals, deductions).collect()}
    assert got == {"A": 90.46, "B": 2.68}


def test_leaderboard_ties_by_id(spark):
    totals = spark.createDataFrame([("b", "B", 10.0), ("a", "A", 10.0), ("c", None, 20.0)],
                                   "digital_service_id string, digital_service_name string, total_payout double")
    board = report.leaderboard(totals).orderBy("rank").collect()
    assert [(r["rank"], r["digital_service_id"]) for r in board] == [(1, "c"), (2, "a"), (3, "b")]
    doc = report.leaderboard_json(report.leaderboard_document(report.leaderboard(totals), d("2020-01-01"),
                                                              d("2020-01-07"))).collect()[0]["doc"]
    assert '"app":null' in doc


def test_grid_places_cells_by_date(spark):
    rows = [("A", d("2020-01-20"), 5.0), ("B", d("2020-01-19"), 7.0)]
    df = spark.createDataFrame(rows, "digital_service_id string, date date, holdings double")
    grid = {r["digital_service_id"]: r for r in report.daily_grid(df, ["holdings"], d("2020-01-19")).collect()}
    assert grid["A"]["d0_holdings"] is None and grid["A"]["d1_holdings"] == 5.0
    assert grid["B"]["d0_holdings"] == 7.0 and grid["B"]["d1_holdings"] is None


def test_run_day_on_horizon_is_rejected():
    with pytest.raises(ValueError):
        check_run_day(P.horizon, P)
