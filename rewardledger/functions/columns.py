"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rewardledger.policy import Policy

APP_ID = "digital_service_id"
APP_NAME = "digital_service_name"


def lit_date(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def is_kept_app(policy: Policy, id_col: str = APP_ID, name_col: str = APP_NAME) -> Column:
    """True for rows of labelled, non-blocklisted apps (exact comparisons).

    A NULL id or name is not kept: ``NOT IN`` over NULL is NULL, which a filter drops.
    """
    return (
        F.col(id_col).isNotNull()
        & F.col(name_col).isNotNull()
        & ~F.col(id_col).isin(*policy.excluded_ids)
        & ~F.col(name_col).isin(*policy.excluded_names)
    )


def is_blocklisted(policy: Policy, id_col: str = APP_ID, name_col: str = APP_NAME) -> Column:
    """Labelled rows whose id or name is on the blocklist."""
    return (
        F.col(id_col).isNotNull()
        & F.col(name_col).isNotNull()
        & (F.col(id_col).isin(*policy.excluded_ids) | F.col(name_col).isin(*policy.excluded_names))
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def cents(x: Column) -> Column:
    """Round money to cents, half away from zero, as ``decimal(20,2)``.

    ``floor(|x| * 100 + 0.5)`` on the unrounded double, with the sign restored.
    """
    whole = (F.signum(x) * F.floor(F.abs(x) * 100 + F.lit(0.5))).cast("decimal(22,0)")
    return (whole / F.lit(100)).cast("decimal(20,2)")


def money_text(x: Column) -> Column:
    """Money as text with exactly two decimals and no grouping, e.g. ``1234.50``."""
    return cents(x).cast("string")


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is zero (never raises under ANSI mode)."""
    return F.when(den != 0, num / den)
