"""Which ledger rows, apps and wallets the payout rules consider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.functions.columns import APP_ID, is_kept_app
from rewardledger.policy import Policy


def exclude_apps(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Ledger rows of labelled, non-blocklisted apps; repeated rows stay repeated.

    This is the eligibility filter of the spend and buy tracks. It is a plain
    filter, so Catalyst pushes it into the Parquet scan.
    """
    return ledger.where(is_kept_app(policy))


def active_apps(ledger: DataFrame) -> DataFrame:
    """(date, id) for every app with any ledger row that day, of any type, no blocklist.

    The day is the booking ``date`` column. A distinct over two short columns: the
    partial aggregate runs before the shuffle, so a busy app costs one row per task.
    """
    return ledger.where(F.col(APP_ID).isNotNull()).select("date", APP_ID).distinct()


def eligible_apps(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Active apps per day after the blocklist: the apps whose buy demand is computed."""
    return active_apps(exclude_apps(ledger, policy))


def tracked_wallets(wallets: DataFrame, policy: Policy) -> DataFrame:
    """Distinct registry wallets with at least one row of a tracked purpose (exact match)."""
    return (
        wallets.where(F.col("wallet").isNotNull() & F.col("purpose").isin(*policy.tracked_purposes))
        .select("wallet")
        .distinct()
    )
