"""Bring stored tables up to date after the ledger was corrected, without computing the history again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardledger import schemas
from rewardledger.functions.columns import APP_ID
from rewardledger.operators import hold, spend
from rewardledger.plans import defaults, ledger
from rewardledger.plans.facts import LedgerFacts
from rewardledger.policy import DEFAULT_POLICY, Policy
from rewardledger.sources.store import Store, at_once, new_work_folder, stored
from rewardledger.sources.tables import Tables

#: The span that holdings are rolled over.
FIRST, LAST = defaults.LEDGER_FIRST_DAY, defaults.LEDGER_LAST_DAY


def changed_days(stored_rows: DataFrame, rows: DataFrame) -> set[dt.date]:
    """Days on which two ledgers differ, whatever the order of their rows: by the number of rows and the sum of their hashes."""
    columns = schemas.TRANSFERS.fieldNames()

    def sums(df: DataFrame, name: str) -> DataFrame:
        # The hash of a row's columns in reverse order makes up the other half of 128 bits.
        halves = [F.sum(F.xxhash64(*c).cast("decimal(38,0)")) for c in (columns, columns[::-1])]
        return df.groupBy("date").agg(F.struct(F.count("*"), *halves).alias(name))

    both = sums(stored_rows, "old").join(sums(rows, "new"), "date", "full")
    return {r["date"] for r in both.where(~F.col("old").eqNullSafe(F.col("new"))).select("date").collect()}


class StoredFacts:
    """A loaded ledger in ``<root>/ledger`` with the daily tables that follow from it in ``<root>/facts``."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, policy: Policy = DEFAULT_POLICY):
        self.spark, self.tables_dir, self.root, self.policy = spark, tables_dir, root.rstrip("/"), policy
        self.store = Store(spark, f"{self.root}/facts", {t: schemas.DAILY_TABLES[t] for t in ("spender_buckets", "holding")})

    def tables(self) -> Tables:
        return Tables(self.spark, self.tables_dir, ledger=f"{self.root}/ledger")

    def load(self, rows: DataFrame) -> None:
        """Store a first ledger and its facts."""
        days = ledger.store_ledger(rows, f"{self.root}/ledger", shuffle=False)
        tables = self.tables()
        with self.store.together():
            at_once([lambda: self.store.replace_covered("spender_buckets", LedgerFacts(tables, self.policy).spender_buckets, days),
                     lambda: self.store.replace_days("holding", LedgerFacts(tables, self.policy, FIRST, LAST).holding, FIRST, LAST)])

    def correct(self, rows: DataFrame, version: str | None = None) -> set[dt.date]:
        """Let ``rows`` take the ledger's place, and return the days that differ. They may lie in the ledger's folder as a new ``version``.

        Only those days are replaced in the ledger. Holdings of all later days move by what changed; earlier days aren't touched.
        """
        days = changed_days(self.tables().transfers, rows)
        if not days:
            return days
        listed = sorted(days)
        ledger.store_ledger(rows.where(F.col("date").isin(listed)), f"{self.root}/ledger", days, version)
        tables = self.tables()
        facts = LedgerFacts(tables, self.policy, listed[0], listed[-1])
        changed = tables.transfers.where(F.col("date").isin(listed))
        buckets = spend.spender_buckets(spend.spender_tiers(spend.spender_totals(changed, self.policy), self.policy), self.policy)
        rolled = [d for d in listed if FIRST <= d <= LAST]
        with self.store.together():
            self.store.replace_covered("spender_buckets", buckets, days)
            if rolled:
                changes = hold.wallet_day_changes(hold.balance_steps(hold.wallet_legs(changed, facts.tracked)), self.policy)
                before = rolled[0] - dt.timedelta(days=1)
                seed = tables.opening_balances.where(F.col("date") == F.lit(before)) if rolled[0] == FIRST else self.store.read_day("holding", before)
                old = seed.select(*hold.HOLDING_COLUMNS).unionByName(self.store.read("holding", rolled[0], LAST).select(*hold.HOLDING_COLUMNS))
                self.store.replace_days("holding", hold.pass_on_changes(old, changes, rolled), rolled[0], LAST)
        return days

    def facts(self) -> DataFrame:
        """date, app, fact and value: spend claims, uncapped holdings of active apps and lifetime net outflow."""
        known = LedgerFacts(self.tables(), self.policy)
        parts = {
            "spend_claim": spend.spend_claims(self.store.read("spender_buckets"), self.policy).withColumnRenamed("claim", "value"),
            "holdings": hold.app_holdings(self.store.read("holding"), known.active).withColumnRenamed("min_balance", "value"),
            "earn_minus_spends": known.net_outflow.withColumnRenamed("earn_minus_spends", "value"),
        }
        found = [rows.select("date", APP_ID, F.lit(fact).alias("fact"), F.col("value").cast("double")) for fact, rows in parts.items()]
        return found[0].unionByName(found[1]).unionByName(found[2])


def apply_ledger_repair(spark: SparkSession, tables_dir: str, out: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Put the repaired ledger in place of the delivered one, and list every daily app fact that changes by half a cent or more.

    A new ``out`` first gets the ledger as delivered and its facts. ``before`` and ``after`` are null where a fact has no value. Storing the
    same repaired ledger again changes nothing and lists nothing.
    """
    kept = StoredFacts(spark, tables_dir, out or new_work_folder(spark, "ledger-repair"), policy)
    if not kept.tables().ledger.days("transfers"):
        kept.load(Tables(spark, tables_dir).transfers)
    before = stored(kept.facts(), "facts-before")
    # The repaired ledger is written where the stored one can take its days from.
    version, folder = kept.tables().ledger.new_version("transfers")
    kept.correct(ledger.repair_ledger(spark, tables_dir, folder=folder), version)
    both = before.withColumnRenamed("value", "before").join(kept.facts().withColumnRenamed("value", "after"), ["date", APP_ID, "fact"], "full")
    moved = F.coalesce(F.abs(F.col("after") - F.col("before")) >= 0.005, F.col("before").isNotNull() | F.col("after").isNotNull())
    return both.where(moved).select("date", APP_ID, "fact", "before", "after")
