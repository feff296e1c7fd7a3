"""Payments for the week: one instruction per payee, batches and batch manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardledger.functions.columns import APP_ID, cents


def payment_instructions(totals: DataFrame, deductions: DataFrame) -> DataFrame:
    """Rounded weekly total less any deduction, to the app's directory wallet.

    Apps without a wallet are not paid. The amount is exact in cents and is not
    floored, so it may be zero or negative.
    """
    owed = deductions.groupBy(APP_ID).agg(F.sum("amount").alias("_deduct"))
    return (totals.where(F.col("wallet").isNotNull())
            .join(owed, APP_ID, "left")
            .select(APP_ID, F.col("wallet").alias("destination"),
                    (cents(F.col("total_payout")) - cents(F.coalesce("_deduct", F.lit(0.0))))
                    .cast("decimal(20,2)").alias("amount")))


def payment_batches(instructions: DataFrame, batch_size: int) -> DataFrame:
    """Batch 0 takes the first ``batch_size`` payees by id, batch 1 all the others.

    Batches are disjoint and never empty, so every payee is paid exactly once.
    """
    order = Window.orderBy(F.col(APP_ID).asc())
    return instructions.select(
        APP_ID, "destination", "amount",
        F.when(F.row_number().over(order) <= batch_size, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("batch"))


def batch_manifest(batches: DataFrame, source: str, account_sequence: int, fee_per_payment: int) -> DataFrame:
    """Each batch as an unsigned transaction: source, sequence number, fee, payments."""
    return batches.groupBy("batch").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list(F.struct(APP_ID, "destination", "amount"))).alias("payments"),
    ).select(
        "batch", F.lit(source).alias("source"),
        (F.lit(account_sequence + 1).cast("bigint") + F.col("batch")).alias("sequence"),
        (F.lit(fee_per_payment).cast("bigint") * F.col("_n")).alias("fee"),
        "payments",
    )
