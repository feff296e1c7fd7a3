"""Weekly report: snapshots of a 7-day window, spreadsheet grids and the leaderboard.

All frames stay distributed. The only global orderings are over one row per
app (leaderboard ranks, the CSV index), which is the size of the report itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardledger.functions.columns import APP_ID, APP_NAME, cents, lit_date, money_text

PAYOUT_MEASURES = ("spend_payout", "hold_payout", "buy_payout", "total_payout")
SPENDER_MEASURES = ("das", "s1_9", "s10_99", "s100_999", "s1000")
HOLDING_MEASURES = ("holdings",)
BUYING_MEASURES = ("lifetime_earns_minus_spends", "prior_buy_demand_payouts", "min_balance", "buy_demand")


def report_window(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows dated within the report window (inclusive)."""
    return df.where(F.col("date").between(lit_date(first), lit_date(last)))


def weekly_totals(payouts: DataFrame, directory: DataFrame) -> DataFrame:
    """Per app with a payout in the window: summed payouts per track and payee details."""
    sums = payouts.groupBy(APP_ID).agg(*[F.sum(m).alias(m) for m in PAYOUT_MEASURES],
                                       F.max(APP_NAME).alias(APP_NAME))
    return sums.join(directory.select(APP_ID, "wallet", "contact", "email"), APP_ID, "left").select(
        APP_ID, *PAYOUT_MEASURES, APP_NAME, "wallet", "contact", "email")


def weekly_payouts_by_date(payouts: DataFrame) -> DataFrame:
    return payouts.select(APP_ID, *PAYOUT_MEASURES, "date", APP_NAME)


def weekly_spenders(tiers: DataFrame) -> DataFrame:
    return tiers.select(APP_ID, "date", *SPENDER_MEASURES)


def weekly_holdings(holding: DataFrame) -> DataFrame:
    """Per app and day: the uncapped sum of its wallets' minimum balances."""
    return (holding.where(F.col(APP_ID).isNotNull()).groupBy(APP_ID, "date")
            .agg(F.sum("min_balance").alias("holdings")))


def weekly_buying(demand: DataFrame) -> DataFrame:
    return demand.select(
        APP_ID, F.col("earn_minus_spends").alias("lifetime_earns_minus_spends"),
        F.col("total_buy_demand_payouts").alias("prior_buy_demand_payouts"),
        "min_balance", "buy_demand", "date", APP_NAME)


def weekly_prior_payouts(history: DataFrame, legacy: DataFrame, first: dt.date) -> DataFrame:
    """Lifetime payouts per app as of the window's first day, legacy included."""
    paid = (history.where(F.col("date") < lit_date(first)).groupBy(APP_ID)
            .agg(F.sum("total_payout").alias("_paid")))
    return paid.join(legacy.select(APP_ID, F.col("amount").alias("_legacy")), APP_ID, "full").select(
        APP_ID, (F.coalesce("_paid", F.lit(0.0)) + F.coalesce("_legacy", F.lit(0.0))).alias("prior_payout"))


def redacted_summary(totals: DataFrame) -> DataFrame:
    """Weekly totals without personal contact details."""
    return totals.drop("contact", "email")


def daily_grid(df: DataFrame, measures, first: dt.date, days: int = 7) -> DataFrame:
    """One row per app with a block of measures per day: ``d{k}_{measure}``.

    Cells are placed by app id and date (conditional aggregation over the known
    seven days), so an app missing on a day gets NULLs there, never a shifted value.
    """
    cells = []
    for k in range(days):
        day = lit_date(first + dt.timedelta(days=k))
        cells += [F.max(F.when(F.col("date") == day, F.col(m))).alias(f"d{k}_{m}") for m in measures]
    return df.groupBy(APP_ID).agg(*cells)


def leaderboard(totals: DataFrame) -> DataFrame:
    """Apps ranked by unrounded weekly total, descending; ties by id; pay in cents."""
    order = Window.orderBy(F.col("total_payout").desc(), F.col(APP_ID).asc())
    return totals.select(
        F.row_number().over(order).cast("bigint").alias("rank"), APP_ID,
        F.col(APP_NAME).alias("app"), cents(F.col("total_payout")).alias("pay"))


def leaderboard_document(board: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The leaderboard as one nested row: ``data`` in rank order and the window dates."""
    return board.agg(F.sort_array(F.collect_list(F.struct("rank", "app", "pay"))).alias("data")).select(
        "data", F.struct(F.lit(first.isoformat()).alias("start_date"),
                         F.lit(last.isoformat()).alias("end_date")).alias("config"))


def leaderboard_json(document: DataFrame) -> DataFrame:
    """The leaderboard document as JSON text (NULL fields kept as JSON null)."""
    return document.select(F.to_json(F.struct("data", "config"), {"ignoreNullFields": "false"}).alias("doc"))


def payout_csv(totals: DataFrame) -> DataFrame:
    """Payout sheet rows: 0-based index by app id, money as two-decimal text."""
    order = Window.orderBy(F.col(APP_ID).asc())
    return totals.select(
        (F.row_number().over(order) - 1).cast("bigint").alias("index"), APP_ID,
        *[money_text(F.col(m)).alias(m) for m in PAYOUT_MEASURES],
        APP_NAME, "wallet", "contact", "email")
