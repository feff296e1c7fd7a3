"""Day calendars and "as of day d" totals without theta joins.

Many payout rules need, for every run day ``d``, a total over history dated
before ``d``. Joining each day to all earlier rows would emit every (day, row)
pair. Instead each key gets a dense day calendar (an ``explode`` of a date
sequence, one row per key and day) and a running window sums the per-day
totals in date order. The calendar is keys x days, which is what the result
holds anyway.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardledger.functions.columns import lit_date


def day_calendar(keys: DataFrame, start: dt.date, end: dt.date, name: str = "date") -> DataFrame:
    """One row per row of ``keys`` and per day from ``start`` to ``end`` inclusive."""
    return keys.withColumn(name, F.explode(F.sequence(lit_date(start), lit_date(end))))


def _window(keys: list[str], inclusive: bool):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    upper = Window.currentRow if inclusive else -1
    return w.orderBy("date").rowsBetween(Window.unboundedPreceding, upper)


def totals_as_of(daily: DataFrame, keys: list[str], values: list[str], start: dt.date,
                 end: dt.date, inclusive: bool = False, maxes: list[str] = ()) -> DataFrame:
    """Per run day ``d`` in [start, end] and key, sums of ``values`` over rows of ``daily``
    dated before ``d`` (on or before ``d`` with ``inclusive``).

    Only (day, key) pairs with at least one such row are returned. ``last_date`` is
    the latest contributing date and ``rows`` the number of contributing rows.
    Columns in ``maxes`` give the greatest non-null value over the same rows.
    ``daily`` needs a ``date`` column, the ``keys`` and the ``values``.
    """
    base = (
        daily.where(F.col("date") < lit_date(start))
        .groupBy(*keys)
        .agg(*[F.sum(v).alias(f"_base_{v}") for v in values],
             *[F.max(m).alias(f"_base_{m}") for m in maxes],
             F.max("date").alias("_base_last"), F.count(F.lit(1)).alias("_base_rows"))
        .where(F.col("_base_rows") > 0)
    )
    recent = (
        daily.where(F.col("date").between(lit_date(start), lit_date(end)))
        .groupBy(*keys, "date")
        .agg(*[F.sum(v).alias(f"_day_{v}") for v in values],
             *[F.max(m).alias(f"_day_{m}") for m in maxes],
             F.count(F.lit(1)).alias("_day_rows"))
    )
    if keys:
        key_rows = base.select(*keys).unionByName(recent.select(*keys)).distinct()
        grid = (day_calendar(key_rows, start, end)
                .join(recent, [*keys, "date"], "left")
                .join(base, keys, "left"))
    else:
        grid = _global_grid(base, recent, start, end)
    w = _window(keys, inclusive)
    seen = F.coalesce(F.sum("_day_rows").over(w), F.lit(0))
    last_recent = F.max(F.when(F.col("_day_rows") > 0, F.col("date"))).over(w)
    out = grid.select(
        *keys, "date",
        *[(F.coalesce(F.col(f"_base_{v}"), F.lit(0.0)) + F.coalesce(F.sum(f"_day_{v}").over(w), F.lit(0.0))).alias(v)
          for v in values],
        *[F.greatest(F.col(f"_base_{m}"), F.max(f"_day_{m}").over(w)).alias(m) for m in maxes],
        F.coalesce(last_recent, F.col("_base_last")).alias("last_date"),
        (F.coalesce(F.col("_base_rows"), F.lit(0)) + seen).alias("rows"),
    )
    return out.where(F.col("rows") > 0)


def _global_grid(base: DataFrame, recent: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar of run days with the day's totals and the before-start totals as columns.

    ``base`` has at most one row (a global aggregate), so it is attached with a
    left join on a constant key rather than a cross join.
    """
    days = recent.sparkSession.range(1).select(
        F.explode(F.sequence(lit_date(start), lit_date(end))).alias("date"))
    return (days.join(recent, ["date"], "left")
            .withColumn("_k", F.lit(1))
            .join(base.withColumn("_k", F.lit(1)), ["_k"], "left")
            .drop("_k"))
