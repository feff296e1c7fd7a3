"""Buy track: each app's net token outflow to users, less buy payouts received."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.functions.calendar import totals_as_of
from rewardledger.functions.columns import APP_ID, APP_NAME

OUTFLOW_TYPES = ("earn", "create")
INFLOW_TYPES = ("spend",)


def signed_app_flows(ledger: DataFrame) -> DataFrame:
    """Earn and create rows as positive flows from the app wallet (source), spend rows
    as negative flows into it (destination). Other types give nothing. No blocklist."""
    is_in = F.col("tx_type").isin(*INFLOW_TYPES)
    return ledger.where(F.col("tx_type").isin(*OUTFLOW_TYPES, *INFLOW_TYPES)).select(
        "date", APP_ID, APP_NAME,
        F.when(is_in, F.col("destination")).otherwise(F.col("source")).alias("wallet"),
        F.when(is_in, -F.col("amount")).otherwise(F.col("amount")).alias("amount"),
    )


def daily_net_flows(flows: DataFrame) -> DataFrame:
    """Per (date, app) with a non-null id: the day's net outflow and greatest name."""
    return (flows.where(F.col(APP_ID).isNotNull())
            .groupBy("date", APP_ID)
            .agg(F.sum("amount").alias("earn_minus_spends"), F.max(APP_NAME).alias(APP_NAME)))


def lifetime_net_outflow(daily: DataFrame, days: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per day in ``days`` (within [start, end]) and app with a flow on or before it:
    the cumulative net outflow and the greatest name seen so far."""
    totals = totals_as_of(daily, [APP_ID], ["earn_minus_spends"], start, end, inclusive=True,
                          maxes=[APP_NAME])
    return totals.join(days.select("date"), ["date"], "left_semi").select(
        "date", APP_ID, APP_NAME, "earn_minus_spends")


def buy_demand(net_outflow: DataFrame, prior_buy: DataFrame, kept_names: DataFrame) -> DataFrame:
    """The daily buy_demand fact table.

    ``kept_names`` is (date, id, name) over ledger rows that pass the blocklist, so
    it is both the set of eligible apps and their labels for the day. Demand is the
    lifetime net outflow less buy payouts already received; it may be negative.
    """
    return (
        net_outflow.select("date", APP_ID, "earn_minus_spends")
        .join(kept_names.select("date", APP_ID, APP_NAME), ["date", APP_ID], "inner")
        .join(prior_buy.select("date", APP_ID, F.col("buy_payout").alias("_paid")), ["date", APP_ID], "left")
        .select(
            APP_ID, APP_NAME, "earn_minus_spends",
            F.coalesce("_paid", F.lit(0.0)).alias("total_buy_demand_payouts"),
            F.lit(0.0).alias("min_balance"),
            (F.col("earn_minus_spends") - F.coalesce("_paid", F.lit(0.0))).alias("buy_demand"),
            "date",
        )
    )


def buy_claims(demand: DataFrame) -> DataFrame:
    """Buy claim per (date, app): demand floored at zero."""
    return demand.select("date", APP_ID, F.when(F.col("buy_demand") >= 0, F.col("buy_demand"))
                         .otherwise(F.lit(0.0)).alias("claim"))
