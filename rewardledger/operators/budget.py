"""Daily budget: carryover pool, per-track caps and prior payouts per app.

Each function evaluates many run days at once from stored payouts, using
running windows over a day calendar (``totals_as_of``), never a join of every
day to every earlier payout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.functions.calendar import day_calendar, totals_as_of
from rewardledger.functions.columns import APP_ID, lit_date
from rewardledger.policy import Policy


def _run_days(spark, start: dt.date, end: dt.date) -> DataFrame:
    return day_calendar(spark.range(1).select(), start, end)


def carryover_from_totals(days: DataFrame, paid: DataFrame, topups: DataFrame, policy: Policy) -> DataFrame:
    """Carryover per run day from paid totals before it and top-ups up to it.

    ``paid`` has (date, total_paid, last_date) with ``last_date`` the latest day
    before the run day that has a payout; ``topups`` has (date, topups). With no
    earlier payout the pool is 0 and top-ups are ignored. May be negative.
    """
    accrued = F.lit(policy.daily_budget) * F.datediff("last_date", lit_date(policy.accrual_origin)).cast("double")
    return (
        days.join(paid.select("date", "total_paid", "last_date"), ["date"], "left")
        .join(topups.select("date", "topups"), ["date"], "left")
        .select(
            "date",
            F.when(F.col("last_date").isNull(), F.lit(0.0))
            .otherwise(accrued - F.col("total_paid") + F.coalesce("topups", F.lit(0.0)))
            .alias("carryover_total"),
        )
    )


def carryover_pool(payouts: DataFrame, additions: DataFrame, start: dt.date, end: dt.date,
                   policy: Policy) -> DataFrame:
    """Budget left over before each day ``d`` in [start, end], plus top-ups up to ``d``."""
    paid = totals_as_of(payouts.select("date", "total_payout"), [], ["total_payout"], start, end)
    tops = totals_as_of(additions.select("date", "amount"), [], ["amount"], start, end, inclusive=True)
    return carryover_from_totals(
        _run_days(payouts.sparkSession, start, end),
        paid.select("date", F.col("total_payout").alias("total_paid"), "last_date"),
        tops.select("date", F.col("amount").alias("topups")),
        policy,
    )


def proportions(track_proportions: DataFrame, policy: Policy) -> DataFrame:
    """Track split per day as (date, spend, hold, buy), or the policy's fixed split."""
    p = track_proportions.select(F.col("day").alias("date"), "spend_proportion", "hold_proportion",
                                 "buy_proportion")
    if policy.fixed_proportions is not None:
        s, h, b = policy.fixed_proportions
        p = p.select("date", F.lit(float(s)).alias("spend_proportion"),
                     F.lit(float(h)).alias("hold_proportion"), F.lit(float(b)).alias("buy_proportion"))
    return p


def track_budgets(carryover: DataFrame, split: DataFrame, policy: Policy) -> DataFrame:
    """Per run day with a split row: the day's cap per track.

    base = daily budget + carryover / days left to the horizon. Days without a
    split row get no row, so nothing is paid on them.
    """
    days_left = F.datediff(lit_date(policy.horizon), F.col("date")).cast("bigint")
    base = F.lit(policy.daily_budget) + F.col("carryover_total") / days_left
    return carryover.join(split, ["date"], "inner").select(
        "date", "carryover_total", days_left.alias("days_left"),
        (F.col("spend_proportion") * base).alias("spend_max_payout"),
        (F.col("hold_proportion") * base).alias("hold_max_payout"),
        (F.col("buy_proportion") * base).alias("buy_max_payout"),
    )


def legacy_as_history(legacy: DataFrame) -> DataFrame:
    """Legacy lifetime payouts as payout rows dated before any run day."""
    return legacy.select(lit_date(dt.date(1970, 1, 1)).alias("date"), APP_ID,
                         F.col("amount").alias("total_payout"))


def prior_payouts(payouts: DataFrame, legacy: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per run day and app: all payouts before the day plus the legacy amount."""
    rows = payouts.select("date", APP_ID, "total_payout").unionByName(legacy_as_history(legacy))
    return totals_as_of(rows, [APP_ID], ["total_payout"], start, end).select(
        "date", APP_ID, F.col("total_payout").alias("prior_payout"))


def prior_buy_payouts(payouts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per run day and app with earlier payouts: the buy payouts received before the day."""
    return totals_as_of(payouts.select("date", APP_ID, "buy_payout"), [APP_ID], ["buy_payout"],
                        start, end).select("date", APP_ID, "buy_payout")
