"""Per-day payout rules evaluated against stored payouts.

For days whose earlier payouts are all stored (the payout history), every day is
independent of the others, so these jobs evaluate the whole span of days in one
plan: prior payouts, carryover and buy payouts "as of" each day come from
running windows over the stored history. By default the span runs from the
programme's first day to the first day without stored payouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardledger import schemas
from rewardledger.operators import allocation, budget
from rewardledger.plans import defaults
from rewardledger.plans.facts import LedgerFacts
from rewardledger.plans.payouts import DayResults, rules_from_history
from rewardledger.policy import DEFAULT_POLICY, Policy, as_date
from rewardledger.sources.store import Store, new_work_folder
from rewardledger.sources.tables import Tables

FIRST = defaults.LEDGER_FIRST_DAY
LAST = defaults.FIRST_UNSETTLED_DAY


def evaluate(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST,
             policy: Policy = DEFAULT_POLICY, all_tracks: bool = False) -> DayResults:
    """All intermediate results of the payout rules for days [start, end].

    With ``all_tracks`` (results built from all three tracks) the app-level facts
    are written out first, since the plan reads each of them several times.
    """
    start, end = as_date(start), as_date(end)
    tables = Tables(spark, tables_dir)
    facts = LedgerFacts(tables, policy, start, end)
    if all_tracks:
        facts.store_app_facts()
    return rules_from_history(facts, tables.payout_history, start, end)


def prior_payouts(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST) -> DataFrame:
    """Everything each app was paid before each day, including legacy payouts."""
    t = Tables(spark, tables_dir)
    return budget.prior_payouts(t.payout_history, t.legacy_payouts, as_date(start), as_date(end))


def prior_buy_payouts(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST) -> DataFrame:
    """Buy-track payouts each app received before each day."""
    return budget.prior_buy_payouts(Tables(spark, tables_dir).payout_history, as_date(start), as_date(end))


def carryover_pool(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Budget left over before each day plus top-ups up to it."""
    t = Tables(spark, tables_dir)
    return budget.carryover_pool(t.payout_history, t.carryover_additions, as_date(start), as_date(end), policy)


def track_budgets(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each day's cap per track."""
    return evaluate(spark, tables_dir, start, end, policy).budgets


def capped_holdings(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Active apps' holdings capped at their prior payouts."""
    return evaluate(spark, tables_dir, start, end, policy).capped_holdings


def hold_claims(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Hold-track claims: capped holdings times the daily hold rate."""
    return evaluate(spark, tables_dir, start, end, policy).hold_claims


def buy_demand(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST, out: str | None = None,
               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The buy_demand fact table for each day, stored by date (one partition per day)."""
    start, end = as_date(start), as_date(end)
    store = Store(spark, out or new_work_folder(spark, "buy-demand"), schemas.DAILY_TABLES)
    store.replace_days("buy_demand", evaluate(spark, tables_dir, start, end, policy).buy_demand, start, end)
    return store.read("buy_demand")


def buy_claims(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST,
               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Buy-track claims: demand floored at zero."""
    return evaluate(spark, tables_dir, start, end, policy).buy_claims


def allocate_spend(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Spend claims scaled pro rata to the spend track's cap."""
    return evaluate(spark, tables_dir, start, end, policy).spend


def allocate_hold(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Hold claims scaled pro rata to the hold track's cap."""
    return evaluate(spark, tables_dir, start, end, policy).hold


def allocate_buy(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Buy claims scaled pro rata to the buy track's cap."""
    return evaluate(spark, tables_dir, start, end, policy).buy


def merge_tracks(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST, out: str | None = None,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The pre-cap payouts table, stored by date."""
    start, end = as_date(start), as_date(end)
    store = Store(spark, out or new_work_folder(spark, "payouts"), schemas.DAILY_TABLES)
    store.replace_days("payouts_pre_cap", evaluate(spark, tables_dir, start, end, policy, all_tracks=True).pre_cap, start, end)
    return store.read("payouts_pre_cap")


def track_concentration(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per day and track, before the share cap: total, top payout, whether it is dominant."""
    return allocation.track_concentration(evaluate(spark, tables_dir, start, end, policy, all_tracks=True).pre_cap, policy)


def cap_dominant_share(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST, out: str | None = None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The final payouts after the share cap, stored by date."""
    start, end = as_date(start), as_date(end)
    store = Store(spark, out or new_work_folder(spark, "payouts"), schemas.DAILY_TABLES)
    store.replace_days("payouts", evaluate(spark, tables_dir, start, end, policy, all_tracks=True).final, start, end)
    return store.read("payouts")



def payout_breakdown(spark: SparkSession, tables_dir: str, start=FIRST, end=LAST,
                     policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Why each app got what it got: per day and app, each track's claim, the
    day's cap, the pro-rata payout and the final payout after the share cap.

    One row per app with a claim allocated on a day that has a budget; tracks the
    app has no claim on are NULL, and ``final_*`` is NULL when the day's merged
    total was not positive (the app was not paid).
    """
    r = evaluate(spark, tables_dir, start, end, policy, all_tracks=True)
    keys = ["date", "digital_service_id"]
    tracks = r.spend.join(r.hold, keys, "full").join(r.buy, keys, "full")
    final = r.final.select(*keys, "digital_service_name",
                           *[F.col(f"{t}_payout").alias(f"final_{t}_payout") for t in ("spend", "hold", "buy")],
                           F.col("total_payout").alias("final_total_payout"))
    return (tracks.join(r.budgets.select("date", "spend_max_payout", "hold_max_payout", "buy_max_payout"),
                        "date", "left")
            .join(final, keys, "left")
            .select(*keys, "digital_service_name",
                    *[c for t in ("spend", "hold", "buy")
                      for c in (f"prior_{t}_payout", f"{t}_max_payout", f"{t}_payout", f"final_{t}_payout")],
                    "final_total_payout"))


def payout_drift(spark: SparkSession, tables_dir: str, start=FIRST, end=None,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stored final payouts against the payouts the rules give for the same days.

    For each day in [start, end] and app with a stored or a recomputed payout:
    the stored and recomputed totals and the difference per track (recomputed
    minus stored, a missing side counting as 0). The recomputation sees the same
    stored history before each day, so a nonzero difference means the stored day
    does not follow from the ledger and the rules. ``end`` defaults to the last stored day.
    """
    if end is None:
        end = Tables(spark, tables_dir).payout_history.agg(F.max("date")).first()[0] or start
    start, end = as_date(start), as_date(end)
    keys = ["date", "digital_service_id"]
    tracks = ("spend", "hold", "buy", "total")
    computed = evaluate(spark, tables_dir, start, end, policy, all_tracks=True).final.select(
        *keys, *[F.col(f"{t}_payout").alias(f"_c_{t}") for t in tracks])
    stored = (Tables(spark, tables_dir).payout_history.where(F.col("date").between(F.lit(start), F.lit(end)))
              .select(*keys, *[F.col(f"{t}_payout").alias(f"_s_{t}") for t in tracks]))
    both = computed.join(stored, keys, "full")
    return both.select(
        *keys, F.col("_s_total").alias("stored_total_payout"), F.col("_c_total").alias("recomputed_total_payout"),
        *[(F.coalesce(f"_c_{t}", F.lit(0.0)) - F.coalesce(f"_s_{t}", F.lit(0.0))).alias(f"{t}_difference")
          for t in tracks])
