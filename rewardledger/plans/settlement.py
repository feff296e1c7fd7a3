"""Daily settlement jobs: settle one day, replay a range, resume, rerun, what-if.

Day ``d`` depends on the payouts of earlier days (carryover, the holding cap and
buy demand), so a range runs day by day. The expensive part, reducing the
ledger, is done once for the whole range and written as small per-day fact
tables. Each day then reads only its own fact partitions and the state table
written by the day before (per-app lifetime payouts), so a day costs the same
however long the range is, and every day's lineage starts from written tables.

The store holds the five daily tables (``spender_buckets``, ``holding``,
``buy_demand``, ``payouts_pre_cap``, ``payouts``), plus ``_state`` (per-app
payout totals before each day) and ``_days`` (one record per settled day:
its completion mark, carryover and totals). A day's tables change together.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardledger import schemas
from rewardledger.functions.columns import APP_ID, lit_date
from rewardledger.operators import allocation, budget, daily, hold
from rewardledger.plans import defaults
from rewardledger.plans.facts import LedgerFacts
from rewardledger.plans.payouts import check_run_day
from rewardledger.policy import DEFAULT_POLICY, Policy, as_date, day_range
from rewardledger.sources.store import Store, at_once, new_work_folder, shared_root, small_frame, stored
from rewardledger.sources.tables import Tables

_S, _D, _F, _L = T.StringType(), T.DateType(), T.DoubleType(), T.LongType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STATE = _struct((APP_ID, _S), ("paid_total", _F), ("paid_buy", _F), ("last_paid", _D), ("legacy", _F),
                ("date", _D))
DAY_RECORD = _struct(("carryover_total", _F), ("paid", _F), ("apps_paid", _L),
                     ("settled_at", T.TimestampType()), ("date", _D))

def payout_store(spark: SparkSession, root: str) -> Store:
    tables = dict(schemas.DAILY_TABLES)
    tables.update({"_state": STATE, "_days": DAY_RECORD})
    return Store(spark, root, tables)


def _initial_state(history: DataFrame, legacy: DataFrame, start: dt.date) -> DataFrame:
    """Per-app state before ``start``: payout totals from stored payouts, the last
    paid day (NULL without payouts) and the legacy amount (NULL without one)."""
    paid = (history.where(F.col("date") < lit_date(start)).groupBy(APP_ID)
            .agg(F.sum("total_payout").alias("paid_total"), F.sum("buy_payout").alias("paid_buy"),
                 F.max("date").alias("last_paid")))
    return (paid.join(legacy.select(APP_ID, F.col("amount").alias("legacy")), APP_ID, "full")
            .withColumn("date", lit_date(start)))


def _next_state(state: DataFrame, final: DataFrame, ds: dt.date) -> DataFrame:
    day = final.select(APP_ID, F.col("total_payout").alias("_t"), F.col("buy_payout").alias("_b"))
    nxt = state.select(APP_ID, "paid_total", "paid_buy", "last_paid", "legacy").join(day, APP_ID, "full")
    paid = F.col("_t").isNotNull()
    return nxt.select(
        APP_ID,
        F.when(paid, F.coalesce("paid_total", F.lit(0.0)) + F.col("_t")).otherwise(F.col("paid_total"))
        .alias("paid_total"),
        F.when(paid, F.coalesce("paid_buy", F.lit(0.0)) + F.col("_b")).otherwise(F.col("paid_buy"))
        .alias("paid_buy"),
        F.when(paid, lit_date(ds)).otherwise(F.col("last_paid")).alias("last_paid"),
        "legacy",
        lit_date(ds + dt.timedelta(days=1)).alias("date"),
    )


class Calendar:
    """The range's small per-day inputs, read once: top-ups and the track split.

    Both are calendar-sized (a row per top-up, a row per day), so the day loop
    keeps them on the driver and turns them into the day's numbers without a job.
    """

    def __init__(self, tables: Tables, policy: Policy, end: dt.date):
        self.policy = policy
        topups = tables.carryover_additions.where((F.col("date") <= lit_date(end)) & F.col("amount").isNotNull())
        self.topups = [(r["date"], r["amount"]) for r in topups.groupBy("date").agg(F.sum("amount").alias("amount")).collect()]
        self.split = {r["date"]: r for r in budget.proportions(tables.track_proportions, policy)
                      .where(F.col("date") <= lit_date(end)).collect()}


class PaidSoFar:
    """Running total of everything paid and the last day with a payout (the
    carryover's inputs), carried across the days of a range."""

    def __init__(self, state: DataFrame):
        row = state.agg(F.sum("paid_total").alias("t"), F.max("last_paid").alias("l")).first()
        self.total = row["t"] or 0.0
        self.last = row["l"]

    def add(self, ds: dt.date, paid: float, apps_paid: int) -> None:
        self.total += paid
        if apps_paid > 0:
            self.last = ds


def _day_budget(paid: PaidSoFar, calendar: Calendar, ds: dt.date, policy: Policy) -> dict:
    """Carryover and track caps of day ``ds``; ``caps`` is None when the day has no
    split row (nothing is paid that day)."""
    if paid.last is None:
        carry = 0.0
    else:
        accrued = policy.daily_budget * float((paid.last - policy.accrual_origin).days)
        carry = accrued - paid.total + sum(a for d, a in calendar.topups if d <= ds)
    split = calendar.split.get(ds)
    caps = None
    if split is not None:
        base = policy.daily_budget + carry / float((policy.horizon - ds).days)
        caps = {f"{t}_max_payout": split[f"{t}_proportion"] * base for t in ("spend", "hold", "buy")}
    return {"carryover_total": carry, "caps": caps}


def _settle_one(store: Store, inputs: DataFrame, state: DataFrame, paid: PaidSoFar, calendar: Calendar, ds: dt.date,
                policy: Policy, pays: bool = True, also: dict[str, DataFrame] | None = None) -> None:
    """Settle day ``ds`` from its settlement ``inputs`` and the apps' ``state`` before it, and replace the day in the store: buy demand, pre-cap and final
    payouts, the next day's state, the day's record, and the tables in ``also``. They are computed first and
    change together. Unless it ``pays``, the day stays without payouts."""
    state = state.cache()
    day_budget = _day_budget(paid, calendar, ds, policy)
    if not pays:
        day_budget["caps"] = None
    rows = daily.with_prior(inputs.where(F.col("date") == lit_date(ds)), state).cache()
    # A day without a track split pays nothing: no pre-cap and no final rows.
    caps = day_budget["caps"]
    pre = daily.pre_cap_payouts(rows if caps else rows.limit(0), caps or dict.fromkeys(("spend_max_payout", "hold_max_payout", "buy_max_payout"), 0.0), policy).cache()
    final = allocation.cap_dominant_share(pre, policy).cache()
    totals = final.agg(F.coalesce(F.sum("total_payout"), F.lit(0.0)).alias("paid"), F.count(F.lit(1)).alias("apps_paid"))
    tables = {"buy_demand": daily.buy_demand(rows), "payouts_pre_cap": pre, "payouts": final, **(also or {})}
    next_state = _next_state(state, final, ds)

    def record():
        """The totals are computed while the tables are being written."""
        found = totals.first()
        store.replace_day("_days", _day_record(store, ds, day_budget["carryover_total"], found["paid"], found["apps_paid"]), ds)
        return found

    with store.together():
        found, *_ = at_once([record, lambda: store.replace_day("_state", next_state, ds + dt.timedelta(days=1)),
                              *[functools.partial(store.replace_day, table, df, ds) for table, df in tables.items()]])
    paid.add(ds, found["paid"], found["apps_paid"])
    for df in (state, rows, pre, final):
        df.unpersist()


def _day_record(store: Store, ds: dt.date, carryover: float, paid: float, apps_paid: int) -> DataFrame:
    """The record of a settled day: what it had to spread, and what it paid."""
    return small_frame(store.spark, [(carryover, paid, apps_paid, dt.datetime.now(dt.timezone.utc), ds)], DAY_RECORD)


def settled_days(store: Store, start: dt.date, end: dt.date) -> set[dt.date]:
    """Days in [start, end] whose completion record is stored."""
    return {day for day in store.days("_days") if start <= day <= end}


def run_range(spark: SparkSession, tables: Tables, store: Store, start: dt.date, end: dt.date,
              policy: Policy = DEFAULT_POLICY, history: DataFrame | None = None,
              resume: bool = False, days: set[dt.date] | None = None) -> DataFrame:
    """Settle days ``start`` to ``end`` in order; returns the stored final payouts of the range.

    With ``days``, only those pay, and the others stay without payouts.

    ``history`` is the stored final payouts before ``start`` (default: the payout
    history table). With ``resume``, days already completed (an unbroken run of
    completion records from ``start``) are skipped and the run continues from the
    first missing day; that day's partial writes are overwritten.
    """
    check_run_day(end, policy)
    history = tables.payout_history if history is None else history
    store, first = store.alone(), start
    if resume:
        done = settled_days(store, start, end)
        while first <= end and first in done:
            first += dt.timedelta(days=1)
    if first <= end:
        facts = LedgerFacts(tables, policy, first, end).store_day_tables()
        store.replace_days("spender_buckets", facts.spender_buckets, first, end)
        store.replace_days("holding", facts.holding, first, end)
        # One row per app and day. The checkpoint cuts the lineage to the ledger, also for a lost executor.
        shared_root(spark)
        inputs = facts.settlement_inputs.checkpoint().cache()
        if first == start:
            store.replace_day("_state", _initial_state(history, tables.legacy_payouts, start), start)
        paid, calendar = PaidSoFar(store.read_day("_state", first)), Calendar(tables, policy, end)
        for ds in day_range(first, end):
            # In a single partition, the joins and totals of the day's apps need no shuffle.
            day, state = inputs.where(F.col("date") == lit_date(ds)).coalesce(1), store.read_day("_state", ds).coalesce(1)
            _settle_one(store, day, state, paid, calendar, ds, policy, days is None or ds in days)
        inputs.unpersist()
    return store.read("payouts").where(F.col("date").between(lit_date(start), lit_date(end)))


def settle_day_job(spark: SparkSession, tables: Tables, store: Store, ds: dt.date,
                   policy: Policy = DEFAULT_POLICY, history: DataFrame | None = None, state: DataFrame | None = None,
                   facts: LedgerFacts | None = None, calendar: Calendar | None = None) -> DataFrame:
    """Settle one day from stored payouts before it. Returns the day's final payouts.

    They are given as ``history`` (the payout history by default), or summed up in the ``state`` that the day before stored.

    Day ``ds`` is replaced in the five daily tables, together with its record; other days stay as they are. The holding rows
    are rolled from the stored ones of ``ds - 1`` if the store has them, else from the opening balances.
    With a loaded ledger, the job reads one day of it and the stored totals per app and day. Who settles many days can pass the
    day's ``facts`` and the ``calendar``, so that they aren't read for each day.
    """
    check_run_day(ds, policy)
    history, store = tables.payout_history if history is None else history, store.alone()
    facts, yesterday = facts or LedgerFacts(tables, policy, ds, ds), ds - dt.timedelta(days=1)
    if ds > policy.program_start and yesterday in store.days("holding"):
        facts.use_holding(hold.roll_holdings_step(store.read_day("holding", yesterday), facts.wallet_changes, ds))
    for name in ("spender_buckets", "holding"):
        facts.__dict__[name] = getattr(facts, name).cache()
    if state is None:
        state = _initial_state(history, tables.legacy_payouts, ds)
    state = state.cache()
    try:
        _settle_one(store, facts.settlement_inputs, state, PaidSoFar(state), calendar or Calendar(tables, policy, ds), ds, policy,
                    also={"spender_buckets": facts.spender_buckets, "holding": facts.holding})
    finally:
        for df in (facts.spender_buckets, facts.holding, state):
            df.unpersist()
    return store.read_day("payouts", ds)


# Entry points taking (spark, tables folder) -----------------------------------------

def settle_inputs(spark: SparkSession, tables_dir: str, inputs: DataFrame, ds, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Final payouts of day ``ds`` from settlement inputs, such as a stream keeps current, and the stored payouts before it.

    Nothing is stored. Days without a track split pay nothing.
    """
    tables, ds = Tables(spark, tables_dir), as_date(ds)
    check_run_day(ds, policy)
    state = stored(_initial_state(tables.payout_history, tables.legacy_payouts, ds), "state")
    caps = _day_budget(PaidSoFar(state), Calendar(tables, policy, ds), ds, policy)["caps"]
    rows = daily.with_prior(inputs.where(F.col("date") == lit_date(ds)), state)
    if caps is None:
        rows, caps = rows.limit(0), dict.fromkeys(("spend_max_payout", "hold_max_payout", "buy_max_payout"), 0.0)
    return allocation.cap_dominant_share(daily.pre_cap_payouts(rows, caps, policy), policy)


def payouts_before(tables: Tables, store: Store, ds: dt.date) -> DataFrame:
    """Final payouts before ``ds``: those of the store for the days it has settled, else the payout history's."""
    settled = sorted(day for day in store.days("_days") if day < ds)
    history = tables.payout_history.where(F.col("date") < lit_date(ds))
    if not settled:
        return history
    return history.where(~F.col("date").isin(settled)).unionByName(store.read("payouts", settled[0], settled[-1]).where(F.col("date").isin(settled)))


def settle_day(spark: SparkSession, tables_dir: str, ds=defaults.FIRST_UNSETTLED_DAY,
               out: str | None = None, policy: Policy = DEFAULT_POLICY, ledger: str | None = None) -> DataFrame:
    """Daily payout job for day ``ds``: one row per app paid that day.

    Days that ``out`` has settled count as paid, in place of the payout history's, so settling day
    after day into one folder equals settling the range. Pass the folder of a loaded ledger as ``ledger`` to read
    a single day of transfers instead of the raw file.
    """
    store, tables, ds = payout_store(spark, out or new_work_folder(spark, "settle-day")), Tables(spark, tables_dir, ledger=ledger), as_date(ds)
    return settle_day_job(spark, tables, store, ds, policy, payouts_before(tables, store, ds))


def settle_range(spark: SparkSession, tables_dir: str, start=defaults.FIRST_UNSETTLED_DAY,
                 end=defaults.LEDGER_LAST_DAY, out: str | None = None,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Replay the daily job over [start, end], each day seeing the earlier days' payouts."""
    store = payout_store(spark, out or new_work_folder(spark, "settle-range"))
    return run_range(spark, Tables(spark, tables_dir), store, as_date(start), as_date(end), policy)


def resume_settlement(spark: SparkSession, tables_dir: str, start=defaults.FIRST_UNSETTLED_DAY,
                      end=defaults.LEDGER_LAST_DAY, out: str | None = None,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Continue an interrupted range replay in ``out`` from its first unfinished day."""
    store = payout_store(spark, out or new_work_folder(spark, "settle-range"))
    return run_range(spark, Tables(spark, tables_dir), store, as_date(start), as_date(end), policy,
                     resume=True)


def settled_store(spark: SparkSession, tables: Tables, out: str | None, purpose: str) -> Store:
    """The payout store in ``out``. One without payouts starts as the payout history."""
    store = payout_store(spark, out or new_work_folder(spark, purpose))
    if store.read("payouts").limit(1).count() == 0:
        store.write_table("payouts", tables.payout_history)
    return store


def rerun_settled_day(spark: SparkSession, tables_dir: str, ds=defaults.RERUN_DAY,
                      out: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Recompute one settled day in a store that starts as the payout history.

    Only day ``ds`` is replaced in the daily tables; later days are not refreshed.
    Returns the stored final payouts after the rerun.
    """
    tables = Tables(spark, tables_dir)
    store = settled_store(spark, tables, out, "rerun")
    settle_day_job(spark, tables, store, as_date(ds), policy, history=store.read("payouts").where(
        F.col("date") < lit_date(as_date(ds))))
    return store.read("payouts")


def restate_payouts(spark: SparkSession, tables_dir: str, start=defaults.RERUN_DAY, out: str | None = None,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Settle a corrected day and all later settled days again; per app, what it was paid and what it is owed.

    The restated days are replaced in the daily tables, and days before ``start`` aren't touched. A day without
    stored payouts stays without. ``adjustment`` is positive where the app is owed money.
    """
    tables, start = Tables(spark, tables_dir), as_date(start)
    store = settled_store(spark, tables, out, "restate")
    before, later = stored(store.read("payouts"), "stored-payouts"), F.col("date") >= lit_date(start)
    days = {r["date"] for r in before.where(later).select("date").distinct().collect()}
    if days:
        run_range(spark, tables, store, start, max(days), policy, history=before.where(~later), days=days)
    total = lambda payouts, name: payouts.where(later).groupBy(APP_ID).agg(F.sum("total_payout").alias(name))
    both = total(before, "paid").join(total(store.read("payouts"), "restated"), APP_ID, "full").fillna(0.0, ["paid", "restated"])
    return both.select(APP_ID, "paid", "restated", (F.col("restated") - F.col("paid")).alias("adjustment"))


def replay_with_policy(spark: SparkSession, tables_dir: str, start=defaults.FIRST_UNSETTLED_DAY,
                       end=defaults.LEDGER_LAST_DAY, daily_budget: float = 400_000_000.0,
                       share_threshold: float = 0.4, share_ceiling: float = 0.6,
                       fixed_proportions=(0.5, 0.2, 0.3), out: str | None = None) -> DataFrame:
    """What-if replay of [start, end] under changed programme parameters."""
    policy = DEFAULT_POLICY.replace(daily_budget=daily_budget, share_threshold=share_threshold,
                                    share_ceiling=share_ceiling, fixed_proportions=fixed_proportions)
    return settle_range(spark, tables_dir, start, end, out, policy)


def carryover_trajectory(spark: SparkSession, tables_dir: str, start=defaults.FIRST_UNSETTLED_DAY,
                         end=defaults.LEDGER_LAST_DAY, out: str | None = None,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Budget pool, amount paid and apps paid per day of a replayed range."""
    root = out or new_work_folder(spark, "settle-range")
    store = payout_store(spark, root)
    run_range(spark, Tables(spark, tables_dir), store, as_date(start), as_date(end), policy, resume=True)
    return (store.read("_days").where(F.col("date").between(lit_date(as_date(start)), lit_date(as_date(end))))
            .select("date", "carryover_total", "paid", "apps_paid"))
