"""Spend track: daily active spenders per app, their tiers and the spend claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardledger.functions.columns import APP_ID, APP_NAME, lit_date
from rewardledger.operators.eligibility import exclude_apps
from rewardledger.policy import Policy

SPEND_TYPES = ("spend", "p2p")


def spender_totals(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per (date, app, sending wallet): the amount spent or sent peer to peer that day.

    Keyed on the app id, labelled with the greatest name among the summed rows, so
    an app that changed its name keeps one row. The key includes the sender, so a
    busy app spreads over many shuffle partitions.
    """
    return (
        exclude_apps(ledger, policy)
        .where(F.col("tx_type").isin(*SPEND_TYPES))
        .groupBy("date", APP_ID, "source")
        .agg(F.max(APP_NAME).alias(APP_NAME), F.sum("amount").alias("amount"))
        .select("date", APP_ID, APP_NAME, "source", "amount")
    )


def _tier_count(policy_tier) -> Column:
    low, high, _ = policy_tier
    cond = F.col("amount") >= low
    if high is not None:
        cond = cond & (F.col("amount") < high)
    return F.count_if(cond)


TIER_COLUMNS = ("s1_9", "s10_99", "s100_999", "s1000")


def spender_tiers(totals: DataFrame, policy: Policy) -> DataFrame:
    """Per (date, app): daily active spenders (das) and their counts per spend tier.

    Half-open tier bounds; a total below the first bound counts in ``das`` only.
    All aggregates are algebraic, so a hot (date, app) group is combined map-side.
    """
    tiers = [_tier_count(t).alias(name) for t, name in zip(policy.tiers, TIER_COLUMNS)]
    return (
        totals.groupBy("date", APP_ID)
        .agg(F.max(APP_NAME).alias(APP_NAME), F.count(F.lit(1)).alias("das"), *tiers)
        .select("date", APP_ID, APP_NAME, "das", *TIER_COLUMNS)
    )


def spender_buckets(tiers: DataFrame, policy: Policy) -> DataFrame:
    """The daily spender_buckets fact table: tier counts plus both spend claims."""
    tiered = None
    for (_, _, reward), name in zip(policy.tiers, TIER_COLUMNS):
        term = F.lit(reward).cast("bigint") * F.col(name)
        tiered = term if tiered is None else tiered + term
    return tiers.select(
        "das", *TIER_COLUMNS,
        tiered.alias("max_payout_feb_onwards"),
        (F.lit(policy.flat_reward).cast("bigint") * F.col("das")).alias("max_payout_jan"),
        APP_ID, APP_NAME, "date",
    )


def spend_claims(buckets: DataFrame, policy: Policy) -> DataFrame:
    """Spend claim per (date, app): flat before the tier cutover, tiered from it on."""
    return buckets.select(
        "date", APP_ID,
        F.when(F.col("date") < lit_date(policy.tier_cutover), F.col("max_payout_jan"))
        .otherwise(F.col("max_payout_feb_onwards")).alias("claim"),
    )
