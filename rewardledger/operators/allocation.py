"""Allocation: pro-rata caps per track, merging the tracks and the share cap.

The day totals are windows partitioned by ``date`` over app-level rows (one row
per app and day), so no total is joined back and many days run at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardledger.functions.columns import APP_ID, APP_NAME
from rewardledger.policy import Policy

TRACKS = ("spend", "hold", "buy")


def pro_rata(claim: Column, cap: Column) -> Column:
    """A day's claim, scaled down if the claims of all rows of the day exceed the cap."""
    total = F.sum(claim).over(Window.partitionBy("date"))
    return F.when(total > cap, claim * cap / total).otherwise(claim)


def allocate(claims: DataFrame, budgets, track: str, active: DataFrame | None = None) -> DataFrame:
    """Scale a track's claims down pro rata when the day's total exceeds the cap.

    ``budgets`` is a frame of per-day caps (days without a row pay nothing), or,
    for a single run day, a mapping of track caps used as literals. The total
    covers every claim of the day; with ``active`` given, apps not active that
    day are dropped afterwards (their share goes unpaid). Claims are never scaled
    up; a NULL claim gives a NULL payout.
    """
    claim = F.col("claim").cast("double")
    if isinstance(budgets, DataFrame):
        cap = F.col(f"{track}_max_payout")
        capped = claims.join(budgets.select("date", f"{track}_max_payout"), ["date"], "inner")
    else:
        cap = F.lit(float(budgets[f"{track}_max_payout"]))
        capped = claims
    scaled = capped.select(
        "date", APP_ID, claim.alias(f"prior_{track}_payout"),
        pro_rata(claim, cap).alias(f"{track}_payout"),
    )
    if active is not None:
        scaled = scaled.join(active.select("date", APP_ID), ["date", APP_ID], "left_semi")
    return scaled


def merge_tracks(spend: DataFrame, hold: DataFrame, buy: DataFrame, names: DataFrame) -> DataFrame:
    """The pre-cap payouts: one row per app and day, missing tracks as 0; only
    rows with a positive total are kept. ``names`` is (date, id, name)."""
    parts = [
        df.select("date", APP_ID, *[
            (F.col(f"{t}_payout") if t == track else F.lit(None).cast("double")).alias(f"{t}_payout")
            for t in TRACKS])
        for df, track in ((spend, "spend"), (hold, "hold"), (buy, "buy"))
    ]
    merged = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("date", APP_ID).agg(
        *[F.coalesce(F.sum(f"{t}_payout"), F.lit(0.0)).alias(f"{t}_payout") for t in TRACKS])
    total = F.col("spend_payout") + F.col("hold_payout") + F.col("buy_payout")
    return (
        merged.withColumn("total_payout", total)
        .where(F.col("total_payout") > 0)
        .join(names.select("date", APP_ID, APP_NAME), ["date", APP_ID], "left")
        .select(APP_ID, APP_NAME, "spend_payout", "hold_payout", "buy_payout", "total_payout", "date")
    )


def track_concentration(payouts: DataFrame, policy: Policy) -> DataFrame:
    """Per day and track: total, largest payout and whether the top app holds more
    than the share threshold. A zero total is never flagged."""
    aggs = []
    for t in TRACKS:
        aggs += [F.sum(f"{t}_payout").alias(f"{t}_total"), F.max(f"{t}_payout").alias(f"{t}_max")]
    out = payouts.groupBy("date").agg(*aggs)
    cols = ["date"]
    for t in TRACKS:
        total, top = F.col(f"{t}_total"), F.col(f"{t}_max")
        flag = F.when(total == 0, F.lit(False)).otherwise(F.try_divide(top, total) > policy.share_threshold)
        cols += [total.alias(f"{t}_total"), top.alias(f"{t}_max"), flag.alias(f"{t}_adjust")]
    return out.select(*cols)


def _capped_track(track: str, policy: Policy):
    day = Window.partitionBy("date")
    pay = F.col(f"{track}_payout")
    total, top = F.sum(pay).over(day), F.max(pay).over(day)
    thr, ceiling = policy.share_threshold, policy.share_ceiling
    # The others are summed on their own: beside a dominant app their total would vanish in the difference.
    others = F.sum(F.when(pay < top, pay).otherwise(0.0)).over(day) + (F.sum((pay == top).cast("int")).over(day) - 1) * top
    share = F.try_divide(top, total)
    adjust = (total != 0) & (share > thr)
    new_top = total * (F.lit(thr) + (share - F.lit(thr)) / F.lit(1.0 - thr) * F.lit(ceiling - thr))
    rest = F.when(others == 0, F.lit(0.0)).otherwise((total - new_top) * F.try_divide(pay, others))
    return (F.when(adjust & (pay == top), new_top).when(adjust, rest).otherwise(pay)).alias(f"{track}_payout")


def cap_dominant_share(payouts: DataFrame, policy: Policy) -> DataFrame:
    """The final payouts: per day and track, an app above the share threshold is cut
    back (shares in (threshold, 1] map linearly onto (threshold, ceiling]) and the
    excess goes to the other apps pro rata. No row is removed."""
    capped = payouts.select(APP_ID, APP_NAME, *[_capped_track(t, policy) for t in TRACKS], "date")
    return capped.select(
        APP_ID, APP_NAME, "spend_payout", "hold_payout", "buy_payout",
        (F.col("spend_payout") + F.col("hold_payout") + F.col("buy_payout")).alias("total_payout"),
        "date",
    )
