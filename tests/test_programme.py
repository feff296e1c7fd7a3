"""The programme over stored tables: the loaded ledger, daily runs, backfilled days and the payment register."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import d, transfer, ts, write_tables
from oracle import compare_frames
from rewardledger.operators import spend
from rewardledger.plans import ledger, programme, settlement, weekly
from rewardledger.sources.store import Store, new_work_folder
from rewardledger.sources.tables import Tables

START, END = dt.date(2020, 2, 1), dt.date(2020, 2, 8)


@pytest.fixture(scope="module")
def operated(spark, sf0001):
    out = new_work_folder(spark, "programme-test")
    return out, programme.run_programme(spark, sf0001, START, END, "2020-02-16", "2020-02-23", out=out).cache()


def test_daily_runs_equal_the_range_and_pay_each_payout_once(spark, sf0001, operated):
    out, paid = operated
    stored = settlement.payout_store(spark, f"{out}/payouts").read("payouts")
    assert compare_frames(stored, settlement.settle_range(spark, sf0001, START, END)) == []
    tables = Tables(spark, sf0001)
    payouts = tables.payout_history.unionByName(stored).where(F.col("date").between(F.lit(d("2020-01-26")), F.lit(END)))
    want = payouts.join(tables.app_directory, "digital_service_id", "left_semi").groupBy("digital_service_id").agg(F.sum("total_payout").alias("paid"))
    assert compare_frames(paid.groupBy("digital_service_id").agg(F.sum("total_payout").alias("paid")), want) == []
    assert paid.where("batch = 0").groupBy("ds").count().agg(F.max("count")).first()[0] <= 25
    assert compare_frames(programme.run_programme(spark, sf0001, START, END, "2020-02-16", "2020-02-23", out=out), paid) == []


def test_the_ledger_is_reduced_once_for_all_days(spark, sf0001, monkeypatch):
    calls, reduce = [], spend.spender_totals
    monkeypatch.setattr(spend, "spender_totals", lambda *a: calls.append(a) or reduce(*a))
    programme.run_programme(spark, sf0001, START, START + dt.timedelta(days=2), "2020-02-16", "2020-02-16")
    assert len(calls) == 1


def test_no_day_overtakes_the_one_before(spark, sf0001, operated):
    with pytest.raises(RuntimeError):
        programme.settle_next_day(spark, sf0001, END + dt.timedelta(days=2), START, operated[0])


def test_a_daily_run_reads_one_day_of_the_ledger(spark, sf0001, operated):
    from rewardledger.plans.facts import LedgerFacts
    from rewardledger.policy import DEFAULT_POLICY

    facts = LedgerFacts(Tables(spark, sf0001, ledger=f"{operated[0]}/ledger"), DEFAULT_POLICY, START, START)
    for frame in (facts.spender_buckets, facts.wallet_changes):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(date" in plan and "2020-02-01" in plan.replace("18293", "2020-02-01")
    # Net outflow needs all history, but only its stored daily totals.
    assert "tx_type" not in facts.net_outflow._jdf.queryExecution().executedPlan().toString()


def test_weekly_report_reads_what_the_daily_runs_stored(spark, sf0001, operated):
    ds, settled = d("2020-02-22"), f"{operated[0]}/payouts"
    week = weekly.Week(spark, sf0001, ds, settled=settled)
    assert week.settled is not None
    for kind in ("spenders", "holdings", "buying"):
        frame = getattr(week, kind)()
        assert frame.count() > 0 and "transfers" not in frame._jdf.queryExecution().executedPlan().toString()
    from_ledger = weekly.Week(spark, sf0001, ds)
    assert compare_frames(week.spenders(), from_ledger.spenders()) == []
    assert compare_frames(week.holdings(), from_ledger.holdings()) == []
    assert weekly.weekly_report(spark, sf0001, ds, settled=settled).count() > 0


def test_a_run_stopped_between_tables_leaves_the_old_day(spark, sf0001, operated, monkeypatch):
    store = settlement.payout_store(spark, f"{operated[0]}/payouts")
    tables = ("spender_buckets", "holding", "buy_demand", "payouts_pre_cap", "payouts")
    before = {t: store.read_day(t, END).toPandas().to_csv() for t in tables}
    replace = Store.replace_day

    def fail(self, table, df, ds):
        if table == "payouts":
            raise OSError("no space left")
        replace(self, table, df.limit(0), ds)

    monkeypatch.setattr(Store, "replace_day", fail)
    with pytest.raises(OSError):
        programme.settle_next_day(spark, sf0001, END, START, operated[0])
    assert {t: store.read_day(t, END).toPandas().to_csv() for t in tables} == before


def test_late_rows_count_once_their_day_is_loaded_again(spark):
    def row(day, amount):
        return transfer(date=d(day), time=ts(f"{day}T10:00:00"), tx_hash=f"{day}{amount}", source="wa", destination="u", amount=amount,
                        tx_type="earn", digital_service_id="a", digital_service_name="A")

    out, late = new_work_folder(spark, "late-ledger"), row("2020-01-02", 5.0)
    first = [row("2020-01-02", 1.0), row("2020-01-03", 2.0), transfer(date=d("2020-01-04"), time=ts("2020-01-04T01:00:00"), tx_hash="x", source="u", destination="v", amount=1.0)]
    ledger.load_ledger(spark, write_tables(spark, transfers=first), out=out)
    again = ledger.load_ledger(spark, write_tables(spark, transfers=[first[0], late]), out=out)
    assert {r["date"].isoformat(): (r["rows"], r["amount"]) for r in again.collect()} == {"2020-01-02": (2, 6.0), "2020-01-03": (1, 2.0), "2020-01-04": (1, 1.0)}
    days = Tables(spark, write_tables(spark), ledger=out).app_days
    assert {r["date"].isoformat(): r["net"] for r in days.collect()} == {"2020-01-02": 6.0, "2020-01-03": 2.0}


def test_backfill_adds_missing_days_once(spark, sf0001):
    out = new_work_folder(spark, "backfill-test")
    added = programme.backfill_missing_days(spark, sf0001, "2020-01-10", "2020-01-14", out=out).cache()
    assert {r["date"].isoformat() for r in added.select("date").distinct().collect()} == {"2020-01-13", "2020-01-14"}
    history = Tables(spark, sf0001).payout_history
    assert compare_frames(settlement.payout_store(spark, out).read("payouts"), history.unionByName(added)) == []
    assert compare_frames(programme.backfill_missing_days(spark, sf0001, "2020-01-10", "2020-01-14", out=out), added) == []
    one = settlement.settle_day(spark, sf0001, "2020-01-13")
    assert compare_frames(added.where("date = DATE '2020-01-13'"), one) == []


def test_register_pays_differences_and_deducts_once(spark):
    """Two apps: one is paid too little at first, the other is restated away."""
    sunday, day = d("2020-02-09"), d("2020-01-20")
    payout = lambda app, total: (app, app.upper(), total, 0.0, 0.0, total, day)
    folder = write_tables(spark, app_directory=[("a", "wa", None, None), ("b", "wb", None, None)], payout_deductions=[("a", 3.0), ("a", 1.0)])
    register = programme.PaymentRegister(Tables(spark, folder), new_work_folder(spark, "register-test"))
    payouts = lambda *rows: spark.createDataFrame([payout(*r) for r in rows], Tables(spark, folder).payout_history.schema)
    for publication in (1, 2):
        register.publish(payouts(("a", 10.0), ("b", 7.0), ("unlisted", 5.0)), sunday, publication)
    register.publish(payouts(("a", 12.5)), sunday, 3)
    rows = {(r["digital_service_id"], r["publication"]): (r["amount"], r["deduction"]) for r in register.rows().collect()}
    assert rows == {("a", 1): (10.0, 4.0), ("b", 1): (7.0, 0.0), ("a", 3): (2.5, 0.0), ("b", 3): (-7.0, 0.0)}
    files = {r["folder"] for r in register.rows().collect()}
    assert sum(spark.read.json(f).count() for f in files) == 4
