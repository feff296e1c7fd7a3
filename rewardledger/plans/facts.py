"""Ledger-scale daily facts, computed once for a span of days.

Everything here reduces the ledger: per-day spender tiers, active and eligible
apps, wallet-day balance changes, the holding roll and app net outflows. These
reductions parallelise across days; only the payout recurrence (``payouts.py``,
``settlement.py``) has to go day by day, and it reads these small facts.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.functions.columns import APP_ID, APP_NAME, is_kept_app, lit_date
from rewardledger.operators import buy, daily, eligibility, hold, spend
from rewardledger.policy import Policy
from rewardledger.sources.store import at_once, stored
from rewardledger.sources.tables import Tables


def app_name_days(ledger: DataFrame) -> DataFrame:
    """Per day, app and name: the signed net flow, and whether any row is a flow. It depends on no programme parameter."""
    t = F.col("tx_type")
    signed = (F.when(t.isin(*buy.INFLOW_TYPES), -F.col("amount"))
              .when(t.isin(*buy.OUTFLOW_TYPES), F.col("amount")))
    flows = F.coalesce(t.isin(*buy.OUTFLOW_TYPES, *buy.INFLOW_TYPES), F.lit(False))
    return ledger.where(F.col(APP_ID).isNotNull()).groupBy("date", APP_ID, APP_NAME).agg(
        F.sum(signed).alias("net"), F.max(flows).alias("flows"))


class LedgerFacts:
    """Lazy ledger reductions over the days ``start`` to ``end`` (inclusive).

    With ``start`` and ``end`` left as None the span is the whole ledger; facts
    that need a calendar then take the first and last booking day from the data.

    ``span_ledger`` restricts the ledger scan to the span (the date predicate is
    pushed into the Parquet scan). Facts that need history read more: the net
    outflow reads all ledger days up to ``end`` and the holding roll starts from
    the opening balances on the programme's first day.
    """

    _DAILY_CHANGES = ("app_totals", "spender_buckets", "wallet_changes")

    def __init__(self, tables: Tables, policy: Policy, start: dt.date | None = None,
                 end: dt.date | None = None):
        self.tables = tables
        self.policy = policy
        self.whole = start is None and end is None
        self._start, self._end = start, end

    @functools.cached_property
    def _bounds(self) -> tuple[dt.date, dt.date]:
        row = self.ledger.agg(F.min("date").alias("a"), F.max("date").alias("b")).first()
        return row["a"], row["b"]

    @property
    def start(self) -> dt.date:
        return self._start if self._start is not None else self._bounds[0]

    @property
    def end(self) -> dt.date:
        return self._end if self._end is not None else self._bounds[1]

    @property
    def ledger(self) -> DataFrame:
        return self.tables.transfers

    @functools.cached_property
    def span_ledger(self) -> DataFrame:
        if self.whole:
            return self.ledger
        return self.ledger.where(F.col("date").between(lit_date(self.start), lit_date(self.end)))

    # Per app and day, one scan -------------------------------------------------
    @functools.cached_property
    def app_days(self) -> DataFrame:
        """Per (date, app) with a non-null id: whether it has kept rows and their greatest
        name, and the day's signed net flow.

        Active apps, eligible apps with their labels and the buy track's daily net
        flows all group by (date, app), so they share this aggregate. It covers history
        up to ``end`` (the net outflow needs it); the span filters apply afterwards. A loaded
        ledger has it stored, else the history is reduced here.
        """
        kept = is_kept_app(self.policy)
        return self.named_days.groupBy("date", APP_ID).agg(
            F.max(F.when(kept, F.col(APP_NAME))).alias("_kept_name"),
            F.max(kept).alias("_kept"),
            F.sum("net").alias("_net"),
            F.max(F.when(F.col("flows"), F.col(APP_NAME))).alias("_flow_name"),
            F.max("flows").alias("_flows"),
        )

    def _in_span(self, df: DataFrame) -> DataFrame:
        if self.whole:
            return df
        return df.where(F.col("date").between(lit_date(self.start), lit_date(self.end)))

    # Eligibility -------------------------------------------------------------
    @functools.cached_property
    def active(self) -> DataFrame:
        return self._in_span(self.app_days).select("date", APP_ID)

    @functools.cached_property
    def kept_names(self) -> DataFrame:
        """(date, id, name) over rows passing the blocklist: eligible apps and labels."""
        return (self._in_span(self.app_days).where(F.col("_kept"))
                .select("date", APP_ID, F.col("_kept_name").alias(APP_NAME)))

    @functools.cached_property
    def tracked(self) -> DataFrame:
        return eligibility.tracked_wallets(self.tables.developer_wallets, self.policy)

    # Spend track ---------------------------------------------------------------
    @functools.cached_property
    def spender_totals(self) -> DataFrame:
        return spend.spender_totals(self.span_ledger, self.policy)

    @functools.cached_property
    def spender_tiers(self) -> DataFrame:
        return spend.spender_tiers(self.spender_totals, self.policy)

    @functools.cached_property
    def spender_buckets(self) -> DataFrame:
        return spend.spender_buckets(self.spender_tiers, self.policy)

    @functools.cached_property
    def spend_claims(self) -> DataFrame:
        return spend.spend_claims(self.spender_buckets, self.policy)

    # Hold track ----------------------------------------------------------------
    @functools.cached_property
    def legs(self) -> DataFrame:
        return hold.wallet_legs(self.span_ledger, self.tracked)

    @functools.cached_property
    def steps(self) -> DataFrame:
        return hold.balance_steps(self.legs)

    @functools.cached_property
    def wallet_changes(self) -> DataFrame:
        """Per (wallet, date) of the span: intraday low and net change."""
        return hold.wallet_day_changes(self.steps, self.policy)

    @functools.cached_property
    def roll_changes(self) -> DataFrame:
        """Wallet-day changes from the programme's first day through ``end``."""
        if self.start == self.policy.program_start:
            return self.wallet_changes
        roll = self.ledger.where(F.col("date").between(lit_date(self.policy.program_start), lit_date(self.end)))
        return hold.wallet_day_changes(hold.balance_steps(hold.wallet_legs(roll, self.tracked)), self.policy)

    @functools.cached_property
    def holding_all(self) -> DataFrame:
        """Holding roll from the opening balances (state of the day before the
        programme starts) through ``end``."""
        return hold.roll_holdings(self.tables.opening_balances, self.roll_changes,
                                  self.policy.program_start, self.end)

    @functools.cached_property
    def holding(self) -> DataFrame:
        return self.holding_all.where(F.col("date").between(lit_date(self.start), lit_date(self.end)))

    def use_holding(self, holding: DataFrame) -> "LedgerFacts":
        """Take the holding rows of the span from elsewhere (e.g. rolled from a stored
        previous day) instead of rolling from the opening balances."""
        for name in ("holding", "app_holdings", "payout_names"):
            self.__dict__.pop(name, None)
        self.__dict__["holding"] = holding
        return self

    @functools.cached_property
    def app_holdings(self) -> DataFrame:
        return hold.app_holdings(self.holding, self.active)

    # Buy track -----------------------------------------------------------------
    @functools.cached_property
    def daily_net_flows(self) -> DataFrame:
        """Per (date, app) with flows: the day's net outflow and greatest flow name."""
        return self.app_days.where(F.col("_flows")).select(
            "date", APP_ID, F.col("_net").alias("earn_minus_spends"), F.col("_flow_name").alias(APP_NAME))

    @functools.cached_property
    def ledger_days(self) -> DataFrame:
        return self.span_ledger.select("date").distinct()

    @functools.cached_property
    def net_outflow(self) -> DataFrame:
        return buy.lifetime_net_outflow(self.daily_net_flows, self.ledger_days, self.start, self.end)

    def _keep(self, name: str) -> None:
        self.__dict__[name] = stored(getattr(self, name), name)

    def store_app_facts(self) -> "LedgerFacts":
        """Write the app- and wallet-level facts of the span to this run's own folder.

        They are one row per app (or tracked wallet) and day, so they stay small
        however large the ledger is; a job that reads them several times then
        reduces the ledger once.
        """
        for names in (("app_days", "spender_buckets", "holding"), ("app_holdings", "net_outflow", "payout_names")):
            at_once([functools.partial(self._keep, name) for name in names])
        return self

    def store_day_tables(self) -> "LedgerFacts":
        """Write what the payout rules read the ledger for to this run's own folder."""
        at_once([functools.partial(self._keep, name) for name in ("named_days", "spender_buckets", "holding")])
        return self

    def store_daily_changes(self) -> "LedgerFacts":
        """Write what daily runs read the ledger for, for all days of the span at once, to this run's own folder.

        Nothing of it depends on payouts or on the balances of the day before.
        """
        at_once([functools.partial(self._keep, name) for name in self._DAILY_CHANGES])
        for name in self._DAILY_CHANGES:
            self.__dict__[name] = getattr(self, name).cache()
        return self

    def of_day(self, ds: dt.date) -> "LedgerFacts":
        """The facts of one day of the span, after ``store_daily_changes``: a few rows for each app and tracked wallet."""
        day = LedgerFacts(self.tables, self.policy, ds, ds)
        for name in self._DAILY_CHANGES:
            # In a single partition, the day's joins and totals need no shuffle.
            day.__dict__[name] = getattr(self, name).where(F.col("date") == lit_date(ds)).coalesce(1)
        return day

    def release(self) -> None:
        """Drop what ``store_daily_changes`` keeps in memory."""
        for name in self._DAILY_CHANGES:
            getattr(self, name).unpersist()

    # Labels --------------------------------------------------------------------
    @functools.cached_property
    def payout_names(self) -> DataFrame:
        """Label per (date, id): greatest name on kept ledger rows, else on holding rows."""
        held = (self.holding.where(F.col(APP_ID).isNotNull())
                .groupBy("date", APP_ID).agg(F.max(APP_NAME).alias("_held")))
        return (self.kept_names.join(held, ["date", APP_ID], "full")
                .select("date", APP_ID, F.coalesce(APP_NAME, "_held").alias(APP_NAME)))

    # All of them together --------------------------------------------------------
    @functools.cached_property
    def named_days(self) -> DataFrame:
        """The ledger's totals by day, app and name up to ``end``: stored with a loaded ledger, else reduced here."""
        stored_days = self.tables.app_days
        if self.whole:
            return app_name_days(self.ledger) if stored_days is None else stored_days
        upto = F.col("date") <= lit_date(self.end)
        return app_name_days(self.ledger.where(upto)) if stored_days is None else stored_days.where(upto)

    @functools.cached_property
    def app_totals(self) -> DataFrame:
        """Names and net outflows so far of the active apps of each day."""
        return self._in_span(daily.app_totals(self.named_days, self.policy))

    @functools.cached_property
    def settlement_inputs(self) -> DataFrame:
        """What the payout rules need to know of each active app and day, in one row."""
        return self._in_span(daily.settlement_inputs(self.app_totals, self.spender_buckets, self.holding, self.policy))
