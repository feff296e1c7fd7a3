"""Wallets that pass tokens among themselves within an app and week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardledger.functions.columns import APP_ID, lit_date
from rewardledger.operators.components import connected_components
from rewardledger.operators.eligibility import exclude_apps
from rewardledger.operators.spend import spender_totals
from rewardledger.policy import Policy
from rewardledger.sources.store import stored


def member(wallet: str) -> Column:
    """A wallet within an app and a week that starts on Sunday."""
    week = F.date_sub("date", F.dayofweek("date") - 1)
    return F.struct(week.alias("week_start"), F.col(APP_ID), F.col(wallet).alias("wallet"))


def spender_claim(policy: Policy) -> Column:
    """What one spender's day adds to the app's spend claim."""
    tiered = F.lit(0)
    for low, _, reward in sorted(policy.tiers):
        tiered = F.when(F.col("amount") >= low, F.lit(reward)).otherwise(tiered)
    return F.when(F.col("date") < lit_date(policy.tier_cutover), F.lit(policy.flat_reward)).otherwise(tiered).cast("bigint")


def linked_spenders(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per week, app and group of wallets linked by transfers between users: its size, transfers and spend claim.

    Links count in both directions and over any number of steps. A group is named by its least wallet.
    """
    passed = exclude_apps(ledger, policy).where("tx_type = 'p2p' AND source != destination")
    ends = passed.select(member("source").alias("x"), member("destination").alias("y"), "amount")
    links = stored(ends.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                   .agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("amount")), "wallet-links")
    groups = stored(connected_components(links.select("a", "b")), "wallet-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("wallets"))
    moved = (links.join(groups, F.col("a") == F.col("node")).groupBy("component")
             .agg(F.sum("transfers").alias("transfers"), F.sum("amount").alias("amount")))
    spent = spender_totals(ledger, policy).select(member("source").alias("node"), spender_claim(policy).alias("claim"))
    claims = spent.join(groups, "node").groupBy("component").agg(F.sum("claim").alias("claim"))
    return sizes.join(moved, "component").join(claims, "component").select(
        "component.week_start", f"component.{APP_ID}", F.col("component.wallet").alias("group_id"), "wallets", "transfers", "amount", "claim")
