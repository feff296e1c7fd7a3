"""The daily payout rules, evaluated for many days at once.

``payout_rules`` takes the ledger facts and, per run day, the state the rules
need from earlier days (prior payouts per app, prior buy payouts, carryover).
When that state comes from stored payouts (``rules_from_history``), every day
is independent and the whole span runs as one plan. The day-by-day replay in
``settlement.py`` feeds the same function one day at a time.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.functions.columns import lit_date
from rewardledger.operators import allocation, budget, buy, hold
from rewardledger.plans.facts import LedgerFacts


class DayResults:
    """The payout rules for run days [start, end], built lazily: each result is
    planned only when asked for, together with what it depends on.

    ``prior`` is (date, id, prior_payout) including legacy payouts, ``prior_buy``
    is (date, id, buy_payout) and ``carryover`` is (date, carryover_total). For a
    single run day the track caps may be given as numbers (``caps``) instead.
    """

    def __init__(self, facts: LedgerFacts, prior: DataFrame, prior_buy: DataFrame,
                 carryover: DataFrame | None, start: dt.date, end: dt.date, caps: dict | None = None):
        self.facts, self.policy = facts, facts.policy
        self._prior, self._prior_buy, self._carryover, self._caps = prior, prior_buy, carryover, caps
        self.start, self.end = start, end

    def _days(self, df: DataFrame) -> DataFrame:
        return _days(df, self.start, self.end)

    @functools.cached_property
    def budgets(self):
        if self._caps is not None:
            return self._caps
        split = budget.proportions(self.facts.tables.track_proportions, self.policy)
        return budget.track_budgets(self._days(self._carryover), split, self.policy)

    @functools.cached_property
    def active(self) -> DataFrame:
        return self._days(self.facts.active)

    @functools.cached_property
    def capped_holdings(self) -> DataFrame:
        return hold.capped_holdings(self._days(self.facts.app_holdings), self._prior)

    @functools.cached_property
    def hold_claims(self) -> DataFrame:
        return hold.hold_claims(self.capped_holdings, self.policy)

    @functools.cached_property
    def buy_demand(self) -> DataFrame:
        return buy.buy_demand(self._days(self.facts.net_outflow), self._prior_buy,
                              self._days(self.facts.kept_names))

    @functools.cached_property
    def buy_claims(self) -> DataFrame:
        return buy.buy_claims(self.buy_demand)

    @functools.cached_property
    def spend_claims(self) -> DataFrame:
        return self._days(self.facts.spend_claims)

    @functools.cached_property
    def spend(self) -> DataFrame:
        return allocation.allocate(self.spend_claims, self.budgets, "spend", self.active)

    @functools.cached_property
    def hold(self) -> DataFrame:
        return allocation.allocate(self.hold_claims, self.budgets, "hold")

    @functools.cached_property
    def buy(self) -> DataFrame:
        return allocation.allocate(self.buy_claims, self.budgets, "buy", self.active)

    @functools.cached_property
    def pre_cap(self) -> DataFrame:
        return allocation.merge_tracks(self.spend, self.hold, self.buy, self._days(self.facts.payout_names))

    @functools.cached_property
    def final(self) -> DataFrame:
        return allocation.cap_dominant_share(self.pre_cap, self.policy)


def _days(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return df.where(F.col("date").between(lit_date(start), lit_date(end)))


def payout_rules(facts: LedgerFacts, prior: DataFrame, prior_buy: DataFrame, carryover: DataFrame | None,
                 start: dt.date, end: dt.date, caps: dict | None = None) -> DayResults:
    """Final payouts (and every intermediate) for the run days [start, end]."""
    return DayResults(facts, prior, prior_buy, carryover, start, end, caps)


def rules_from_history(facts: LedgerFacts, history: DataFrame, start: dt.date, end: dt.date) -> DayResults:
    """Payout rules for run days [start, end] with stored payouts as the only history."""
    t = facts.tables
    prior = budget.prior_payouts(history, t.legacy_payouts, start, end)
    prior_buy = budget.prior_buy_payouts(history, start, end)
    carry = budget.carryover_pool(history, t.carryover_additions, start, end, facts.policy)
    return payout_rules(facts, prior, prior_buy, carry, start, end)


def check_run_day(ds: dt.date, policy) -> None:
    """Reject run days on or after the programme horizon (no days left to spread over)."""
    if ds >= policy.horizon:
        raise ValueError(f"run day {ds} is on or after the programme horizon {policy.horizon}")

