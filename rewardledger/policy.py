"""Programme parameters of the app payout rules.

Every constant the payout rules depend on lives in one frozen dataclass, so a
what-if replay is just another ``Policy`` value (see ``Policy.replace``).
"""

from __future__ import annotations

import dataclasses
import datetime as dt


@dataclasses.dataclass(frozen=True)
class Policy:
    # Tokens the programme pays out per day, before carryover.
    daily_budget: float = 500_000_000.0
    # Budget accrues from this day on; accrual is counted from the day before.
    program_start: dt.date = dt.date(2020, 1, 1)
    # Exclusive end of the programme; the carryover is spread over the days left.
    horizon: dt.date = dt.date(2021, 1, 1)
    # From this day on the spend claim uses the tiered rewards, before it the flat one.
    tier_cutover: dt.date = dt.date(2020, 2, 1)
    # Flat spend reward per daily active spender (before the cutover).
    flat_reward: int = 15_000
    # Tiered spend rewards: (lower bound inclusive, upper bound exclusive or None, reward).
    tiers: tuple = ((1, 10, 3_000), (10, 100, 6_000), (100, 1_000, 12_000), (1_000, None, 30_000))
    # Daily hold reward rate, applied to capped holdings (kept as this exact literal).
    hold_rate: float = 0.00136986301
    # A track's top app is cut back when its share exceeds the threshold; shares in
    # (threshold, 1] map linearly onto (threshold, ceiling].
    share_threshold: float = 0.5
    share_ceiling: float = 2.0 / 3.0
    # Apps excluded from the spend and buy tracks, by id and by name (exact match).
    excluded_ids: tuple = ("kik", "kit", "TIPC", "other")
    excluded_names: tuple = ("Kinit", "other", "anonymous", "TestApp")
    # Wallet registry purposes whose balances the hold track follows (exact match).
    tracked_purposes: tuple = ("hold", "kre")
    # Weekly report: the window is [ds - report_lag_days, ds - report_lag_days + report_days - 1].
    report_lag_days: int = 21
    report_days: int = 7
    # Payment batches: the first batch holds this many payments, the second the rest.
    batch_size: int = 25
    fee_per_payment: int = 100
    # When set, every day's track split is replaced by this (spend, hold, buy) triple.
    fixed_proportions: tuple | None = None
    # Width, in seconds, of the time slices a wallet-day is split into when running
    # balances are computed, so one very busy wallet does not land in a single task.
    balance_slice_seconds: int = 60

    @property
    def accrual_origin(self) -> dt.date:
        """Day from which budget accrual is counted (the day before the programme)."""
        return self.program_start - dt.timedelta(days=1)

    def replace(self, **changes) -> "Policy":
        return dataclasses.replace(self, **changes)

    def report_window(self, ds: dt.date) -> tuple[dt.date, dt.date]:
        """First and last day (inclusive) of the weekly report for run date ``ds``."""
        first = ds - dt.timedelta(days=self.report_lag_days)
        return first, first + dt.timedelta(days=self.report_days - 1)


DEFAULT_POLICY = Policy()


def as_date(value) -> dt.date:
    """Accept a ``datetime.date`` or ISO text and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_range(start, end) -> list[dt.date]:
    """Inclusive list of days from ``start`` to ``end``."""
    s, e = as_date(start), as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
