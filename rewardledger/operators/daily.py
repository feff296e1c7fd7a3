"""One day's payouts from its settlement inputs: one row per active app, joined once to what the app was paid before.

The rules are those of the track operators, which evaluate many days from stored payouts. Here all tracks stand side by side
in a row, so a day takes a single short plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardledger.functions.columns import APP_ID, APP_NAME, is_kept_app
from rewardledger.operators.allocation import TRACKS, pro_rata
from rewardledger.operators.hold import capped_balance
from rewardledger.operators.spend import spend_claims
from rewardledger.policy import Policy


def app_totals(named_days: DataFrame, policy: Policy) -> DataFrame:
    """Each active app and day with the app's name, if it is eligible, and its net outflow so far.

    ``named_days`` has the ledger's totals by day, app and name from the first day on. An app is active on the days it has there, so
    its running total needs no calendar.
    """
    kept = is_kept_app(policy)
    days = named_days.groupBy("date", APP_ID).agg(F.max(F.when(kept, F.col(APP_NAME))).alias("kept_name"), F.sum("net").alias("net"))
    so_far = Window.partitionBy(APP_ID).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("net", F.sum("net").over(so_far))


def settlement_inputs(totals: DataFrame, buckets: DataFrame, holding: DataFrame, policy: Policy) -> DataFrame:
    """What the payout rules need to know of each active app and day, in one row.

    That is the app's name, its spend claim (0 without one), the holdings of its wallets (null without any) and, if it is
    eligible, its lifetime net outflow. ``totals`` are the ``app_totals``.
    """
    held = holding.where(F.col(APP_ID).isNotNull()).groupBy("date", APP_ID).agg(F.max(APP_NAME).alias("held_name"), F.sum("min_balance").alias("holdings"))
    claims = spend_claims(buckets, policy).withColumnRenamed("claim", "spend_claim")
    return totals.join(held, ["date", APP_ID], "left").join(claims, ["date", APP_ID], "left").select(
        "date", APP_ID, F.coalesce("kept_name", "held_name").alias(APP_NAME), F.coalesce("spend_claim", F.lit(0)).cast("long").alias("spend_claim"),
        "holdings", F.when(F.col("kept_name").isNotNull(), F.col("net")).alias("earn_minus_spends"))


def with_prior(inputs: DataFrame, state: DataFrame) -> DataFrame:
    """``inputs`` with ``prior`` (all earlier payouts, the previous programme's included) and ``prior_buy``; null without any."""
    paid = F.col("last_paid").isNotNull()
    before = state.select(
        APP_ID, F.when(paid | F.col("legacy").isNotNull(), F.coalesce("paid_total", F.lit(0.0)) + F.coalesce("legacy", F.lit(0.0))).alias("prior"),
        F.when(paid, F.col("paid_buy")).alias("prior_buy"))
    return inputs.join(before, APP_ID, "left")


def buy_demand(rows: DataFrame) -> DataFrame:
    """The day's buy_demand table: eligible apps with any flow so far."""
    received = F.coalesce("prior_buy", F.lit(0.0))
    return rows.where(F.col("earn_minus_spends").isNotNull()).select(
        APP_ID, APP_NAME, "earn_minus_spends", received.alias("total_buy_demand_payouts"), F.lit(0.0).alias("min_balance"),
        (F.col("earn_minus_spends") - received).alias("buy_demand"), "date")


def pre_cap_payouts(rows: DataFrame, caps: dict[str, float], policy: Policy) -> DataFrame:
    """The day's payouts before the share cap; only rows with a positive total."""
    claims = {
        "spend": F.col("spend_claim").cast("double"),
        "hold": capped_balance(F.col("holdings"), F.col("prior")) * F.lit(policy.hold_rate),
        "buy": F.when(F.col("earn_minus_spends").isNotNull(), F.greatest(F.lit(0.0), F.col("earn_minus_spends") - F.coalesce("prior_buy", F.lit(0.0)))),
    }
    payouts = rows.select(APP_ID, APP_NAME, "date", *[
        F.coalesce(pro_rata(claims[t], F.lit(float(caps[f"{t}_max_payout"]))), F.lit(0.0)).alias(f"{t}_payout") for t in TRACKS])
    total = F.col("spend_payout") + F.col("hold_payout") + F.col("buy_payout")
    return payouts.withColumn("total_payout", total).where("total_payout > 0").select(
        APP_ID, APP_NAME, "spend_payout", "hold_payout", "buy_payout", "total_payout", "date")
