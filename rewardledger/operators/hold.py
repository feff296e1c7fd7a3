"""Hold track: balances of tracked app wallets and the hold claims built on them.

Running balances are ordered sums, so they need a window. A single wallet can sit
on one side of a large share of all transfers, so a window over one wallet-day
would put all of that wallet's day into one task. The day is therefore cut into
fixed time slices: the running sum is taken within each slice, each slice's total
and lowest point are reduced to one row, and a second, short window over the
slices of a wallet-day turns slice totals into offsets. The result is identical
to one window over the whole day because slices follow the (time, tx_hash) order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardledger.functions.columns import APP_ID, APP_NAME, lit_date
from rewardledger.policy import Policy

HOLDING_COLUMNS = ("wallet", "date", "min_balance", "end_of_day_balance", APP_NAME, APP_ID)


def wallet_legs(ledger: DataFrame, tracked: DataFrame) -> DataFrame:
    """Each transfer touching a tracked wallet as a debit (source) and/or credit
    (destination) leg on that wallet. All types and apps; repeated rows repeat.

    One scan: both sides are emitted with ``inline`` and matched to the tracked
    wallets with a single join (the registry is small; the planner broadcasts it
    when its size allows, else AQE splits skewed partitions).
    """
    sides = ledger.select(
        "date", "time", "tx_hash",
        F.inline(F.array(
            F.struct(F.col("source").alias("wallet"), (-F.col("amount")).alias("amount")),
            F.struct(F.col("destination").alias("wallet"), F.col("amount").alias("amount")),
        )),
    )
    return sides.join(tracked.select("wallet"), "wallet", "inner").select(
        "date", "wallet", "time", "tx_hash", "amount")


def balance_steps(legs: DataFrame) -> DataFrame:
    """Legs netted per (wallet, date, time, tx_hash): one step per transaction,
    so self-transfers and multi-operation transactions have a defined order."""
    return legs.groupBy("wallet", "date", "time", "tx_hash").agg(F.sum("amount").alias("amount"))


def _with_slices(steps: DataFrame, policy: Policy) -> DataFrame:
    width = F.lit(policy.balance_slice_seconds * 1_000_000)
    sliced = steps.withColumn("_slice", F.floor(F.unix_micros("time") / width))
    w = (Window.partitionBy("wallet", "date", "_slice").orderBy("time", "tx_hash")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return sliced.withColumn("_prefix", F.sum("amount").over(w))


def _slice_offsets(sliced: DataFrame) -> DataFrame:
    per_slice = sliced.groupBy("wallet", "date", "_slice").agg(
        F.sum("amount").alias("_total"), F.min("_prefix").alias("_low"))
    w = (Window.partitionBy("wallet", "date").orderBy("_slice")
         .rowsBetween(Window.unboundedPreceding, -1))
    return per_slice.withColumn("_offset", F.coalesce(F.sum("_total").over(w), F.lit(0.0)))


def running_balance(steps: DataFrame, policy: Policy) -> DataFrame:
    """Intraday running balance change of each wallet, step by step, from zero."""
    sliced = _with_slices(steps, policy)
    offsets = _slice_offsets(sliced).select("wallet", "date", "_slice", "_offset")
    return sliced.join(offsets, ["wallet", "date", "_slice"]).select(
        "wallet", "date", "time", "tx_hash", "amount",
        (F.col("_offset") + F.col("_prefix")).alias("balance"))


def wallet_day_changes(steps: DataFrame, policy: Policy) -> DataFrame:
    """Per (wallet, date): ``low`` = lowest running balance change of the day and
    ``net`` = the day's net change (the running balance after the last step)."""
    offsets = _slice_offsets(_with_slices(steps, policy))
    return offsets.groupBy("wallet", "date").agg(
        F.min(F.col("_offset") + F.col("_low")).alias("low"),
        F.sum("_total").alias("net"))


def roll_holdings(seed: DataFrame, changes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily holding rows for days ``start`` to ``end`` rolled forward from ``seed``.

    ``seed`` holds the state of the day before ``start`` (one row per wallet). A
    wallet with a seed row has a row every day: open = previous close,
    min_balance = open + min(0, low), end_of_day_balance = open + net, labels
    copied from the seed. Equal to applying ``roll_holdings_step`` day after day:
    the window adds each day's net to the previous close in date order, and the
    calendar is one row per wallet and day (wallets come from the small registry).
    """
    origin = start - dt.timedelta(days=1)
    seeds = seed.where(F.col("date") == lit_date(origin))
    grid = seeds.select(
        "wallet", APP_NAME, APP_ID,
        F.explode(F.sequence(lit_date(start), lit_date(end))).alias("date"),
    ).join(changes.where(F.col("date").between(lit_date(start), lit_date(end)))
           .select("wallet", "date", "low", "net"), ["wallet", "date"], "left")
    series = seeds.select(
        "wallet", APP_NAME, APP_ID, "date", F.lit(None).cast("double").alias("low"),
        F.col("end_of_day_balance").alias("net"),
    ).unionByName(grid.select("wallet", APP_NAME, APP_ID, "date",
                              F.coalesce("low", F.lit(0.0)).alias("low"),
                              F.coalesce("net", F.lit(0.0)).alias("net")))
    w = Window.partitionBy("wallet").orderBy("date")
    close = F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rolled = series.withColumn("end_of_day_balance", close).withColumn(
        "_open", F.lag("end_of_day_balance").over(w))
    return rolled.where(F.col("date") >= lit_date(start)).select(
        "wallet", "date",
        (F.col("_open") + F.least(F.lit(0.0), F.col("low"))).alias("min_balance"),
        "end_of_day_balance", APP_NAME, APP_ID,
    )


def roll_holdings_step(previous: DataFrame, changes: DataFrame, ds: dt.date) -> DataFrame:
    """One day of the holding roll: reads only the state of ``ds - 1``."""
    prev = previous.where(F.col("date") == lit_date(ds - dt.timedelta(days=1)))
    day = changes.where(F.col("date") == lit_date(ds)).select("wallet", "low", "net")
    return prev.join(day, "wallet", "left").select(
        "wallet", lit_date(ds).alias("date"),
        (F.col("end_of_day_balance") + F.least(F.lit(0.0), F.coalesce("low", F.lit(0.0)))).alias("min_balance"),
        (F.col("end_of_day_balance") + F.coalesce("net", F.lit(0.0))).alias("end_of_day_balance"),
        APP_NAME, APP_ID,
    )


def pass_on_changes(holding: DataFrame, changes: DataFrame, days: list[dt.date]) -> DataFrame:
    """Correct stored holding rows after the ledger rows of ``days`` changed.

    ``holding`` has every day from the one before the first of ``days``, and ``changes`` the new low and net of each wallet on
    ``days``. What a day did to a balance follows from the stored rows, so later days move by the difference, and no other day's
    transfers are read. Returns the rows from the first of ``days`` on.
    """
    by_date = Window.partitionBy("wallet").orderBy("date")
    rows = (holding.withColumn("_open", F.lag("end_of_day_balance").over(by_date)).where(F.col("date") >= lit_date(min(days)))
            .join(changes.select("wallet", "date", "low", "net"), ["wallet", "date"], "left"))
    again = F.col("date").isin(days)
    dip = F.when(again, F.least(F.lit(0.0), F.coalesce("low", F.lit(0.0)))).otherwise(F.col("min_balance") - F.col("_open"))
    net = F.when(again, F.coalesce("net", F.lit(0.0))).otherwise(F.col("end_of_day_balance") - F.col("_open"))
    rows = rows.select("wallet", "date", "_open", dip.alias("_dip"), net.alias("_net"), (net - (F.col("end_of_day_balance") - F.col("_open"))).alias("_more"), APP_NAME, APP_ID)
    earlier = F.coalesce(F.sum("_more").over(by_date.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    opening = F.col("_open") + earlier
    return rows.select("wallet", "date", (opening + F.col("_dip")).alias("min_balance"), (opening + F.col("_net")).alias("end_of_day_balance"), APP_NAME, APP_ID)


def app_holdings(holding: DataFrame, active: DataFrame) -> DataFrame:
    """Per active app and day: the sum of its wallets' minimum balances (uncapped)."""
    return (
        holding.where(F.col(APP_ID).isNotNull())
        .join(active.select("date", APP_ID), ["date", APP_ID], "left_semi")
        .groupBy("date", APP_ID)
        .agg(F.max(APP_NAME).alias(APP_NAME), F.sum("min_balance").alias("min_balance"))
    )


def capped_balance(balance: Column, prior: Column) -> Column:
    """A balance, or what the app has been paid before if that is less; null without a balance."""
    cap = F.coalesce(prior, F.lit(0.0))
    return F.when(balance <= cap, balance).when(balance > cap, prior)


def capped_holdings(holdings: DataFrame, prior: DataFrame) -> DataFrame:
    """Cap holdings at prior lifetime payouts. With no payout history the cap tests
    against 0 but yields NULL; negative holdings stay negative."""
    return holdings.join(prior.select("date", APP_ID, "prior_payout"), ["date", APP_ID], "left").select(
        "date", APP_ID,
        capped_balance(F.col("min_balance"), F.col("prior_payout")).alias("min_balance"),
    )


def hold_claims(capped: DataFrame, policy: Policy) -> DataFrame:
    """Hold claim per (date, app): capped holdings times the daily hold rate."""
    return capped.select("date", APP_ID, (F.col("min_balance") * F.lit(policy.hold_rate)).alias("claim"))
