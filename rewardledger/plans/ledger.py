"""Ledger jobs: load the ledger and publish the per-day ledger facts.

Each function takes a Spark session and the folder holding the input tables
(``<tables_dir>/<name>.parquet``) and returns a DataFrame. Jobs whose output is
a stored table write it under ``out`` (default: a fresh folder under the shared
checkpoint folder) and return what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardledger import schemas
from rewardledger.functions.columns import APP_ID, APP_NAME, utc_date
from rewardledger.operators import buy, eligibility, hold, linked, monitoring, repair
from rewardledger.plans import defaults
from rewardledger.plans.facts import LedgerFacts, app_name_days
from rewardledger.policy import DEFAULT_POLICY, Policy, as_date
from rewardledger.sources.store import Store, new_work_folder, stored
from rewardledger.sources.tables import Tables, read_table, table_path


def _facts(spark, tables_dir, policy, start=None, end=None) -> LedgerFacts:
    return LedgerFacts(Tables(spark, tables_dir), policy, start, end)


def store_ledger(rows: DataFrame, out: str, days: set[dt.date] = frozenset(), version: str | None = None, shuffle: bool = True) -> set[dt.date]:
    """Replace ``days`` and all others that ``rows`` has in the loaded ledger in ``out``, with the totals that follow. Returns those days.

    Rows and totals change together, so a late row counts once the day it belongs to has been loaded again. Rows that already lie in
    the ledger's folder as a new ``version`` aren't written again.
    """
    ledger = Store(rows.sparkSession, out, schemas.LEDGER_TABLES)
    with ledger.together():
        if version:
            written, present = ledger.take_days("transfers", version, days)
        else:
            written, present = ledger.replace_covered("transfers", rows, days, shuffle)
        days = days | present
        # A day may have rows, but none of an app.
        ledger.replace_covered("app_days", app_name_days(written), days)
    return days


def load_ledger(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Ingest the raw transfer files into a ledger table by date, which the daily jobs read.

    The files are read with the declared 18-column schema (a missing or mistyped
    column fails the load) and every row is written unchanged, repeats included.
    Exactly the dates that the input covers are replaced, so a reload never duplicates.
    Returns per stored date: rows, distinct hashes, amount. Pass ``out`` to the daily
    jobs as ``ledger``.
    """
    out = out or new_work_folder(spark, "ledger")
    store_ledger(read_table(spark, table_path(tables_dir, "transfers"), schemas.TRANSFERS, "transfers"), out)
    return Store(spark, out, schemas.LEDGER_TABLES).read("transfers").groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("tx_hash").alias("hashes"),
        F.sum("amount").alias("amount"))


def repair_ledger(spark: SparkSession, tables_dir: str, out: str | None = None, folder: str | None = None) -> DataFrame:
    """Write a clean ledger: each transfer once, on its own UTC day, with missing app labels restored.

    The clean ledger is partitioned by date, in ``<out>/transfers`` or another ``folder``. Rows are written by the tasks that read them,
    so the ledger isn't shuffled; a ledger that wasn't delivered in order of time gets more files. Rows that still lack an id or a name are also listed in a table
    of their own, ``unlabelled``. Returns the clean ledger.
    """
    tables, out = Tables(spark, tables_dir), out or new_work_folder(spark, "clean-ledger")
    again = stored(monitoring.repeated_hashes(tables.transfers), "repeated-hashes")
    clean = monitoring.distinct_rows(tables.transfers, again).withColumn("date", utc_date(F.col("time")))
    folder = folder or f"{out}/transfers"
    repair.restore_labels(clean, tables.developer_wallets).write.mode("overwrite").partitionBy("date").parquet(folder)
    written = spark.read.schema(schemas.TRANSFERS).parquet(folder).select(*schemas.TRANSFERS.fieldNames())
    written.where(F.col(APP_ID).isNull() | F.col(APP_NAME).isNull()).write.mode("overwrite").parquet(f"{out}/unlabelled")
    return written


def linked_spenders(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Groups of wallets that pass tokens among themselves, and the spend claim they raise, per app and week."""
    return linked.linked_spenders(Tables(spark, tables_dir).transfers, policy)


def exclude_apps(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Ledger rows of labelled, non-blocklisted apps (the spend and buy filter)."""
    return eligibility.exclude_apps(Tables(spark, tables_dir).transfers, policy)


def active_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apps with at least one ledger row per day."""
    return eligibility.active_apps(Tables(spark, tables_dir).transfers)


def eligible_apps(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Active apps per day after the blocklist."""
    return eligibility.eligible_apps(Tables(spark, tables_dir).transfers, policy)


def tracked_wallets(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Registry wallets whose balances the hold track follows."""
    return eligibility.tracked_wallets(Tables(spark, tables_dir).developer_wallets, policy)


def spender_totals(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per day, app and sender: the amount spent or sent peer to peer."""
    return _facts(spark, tables_dir, policy).spender_totals


def spender_tiers(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Daily active spenders per app and their spend tiers."""
    return _facts(spark, tables_dir, policy).spender_tiers


def spender_buckets(spark: SparkSession, tables_dir: str, out: str | None = None,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The spender_buckets fact table for every ledger day, stored by date.

    Each day present replaces its partition, so a day is never appended twice.
    """
    facts = _facts(spark, tables_dir, policy)
    store = Store(spark, out or new_work_folder(spark, "spender-buckets"), schemas.DAILY_TABLES)
    store.replace_days("spender_buckets", facts.spender_buckets, facts.start, facts.end)
    return store.read("spender_buckets")


def spend_claims(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Spend claim per app and day (flat before the cutover, tiered from it on)."""
    return _facts(spark, tables_dir, policy).spend_claims


def wallet_legs(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Debit and credit legs of every transfer touching a tracked wallet."""
    return _facts(spark, tables_dir, policy).legs


def running_balance(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Intraday running balance change of tracked wallets, step by step."""
    return hold.running_balance(_facts(spark, tables_dir, policy).steps, policy)


def intraday_low(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Lowest running balance change of each tracked wallet per day."""
    return _facts(spark, tables_dir, policy).wallet_changes.select("wallet", "date", "low")


def closing_change(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Net balance change of each tracked wallet per day."""
    return _facts(spark, tables_dir, policy).wallet_changes.select("wallet", "date", "net")


def roll_holdings(spark: SparkSession, tables_dir: str, start=defaults.LEDGER_FIRST_DAY,
                  end=defaults.LEDGER_LAST_DAY, out: str | None = None,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The daily holding table rolled forward, stored by day.

    The ledger's first day starts from the opening balances. A later ``start`` continues from the holding that
    ``out`` has for the day before, and fails if there is none.
    """
    start, end = as_date(start), as_date(end)
    facts = _facts(spark, tables_dir, policy.replace(program_start=start), start, end)
    store = Store(spark, out or new_work_folder(spark, "holding"), schemas.DAILY_TABLES)
    holding = facts.holding
    if start != defaults.LEDGER_FIRST_DAY:
        before = store.read_day("holding", start - dt.timedelta(days=1))
        if before.isEmpty():
            raise ValueError(f"no holding is stored for the day before {start}")
        holding = hold.roll_holdings(before, facts.wallet_changes, start, end)
    store.replace_days("holding", holding, start, end)
    return store.read("holding")


def seed_holding_state(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the opening balances as the holding state of their day, one row per wallet.

    Reseeding replaces that day's partition only.
    """
    seed = Tables(spark, tables_dir).opening_balances
    store = Store(spark, out or new_work_folder(spark, "holding"), schemas.DAILY_TABLES)
    for day in sorted(r["date"] for r in seed.select("date").distinct().collect()):
        store.replace_day("holding", seed.where(F.col("date") == F.lit(day)), day)
    return store.read("holding")


def app_holdings(spark: SparkSession, tables_dir: str, start=defaults.LEDGER_FIRST_DAY,
                 end=defaults.LEDGER_LAST_DAY, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per active app and day: the sum of its wallets' minimum balances (uncapped)."""
    return _facts(spark, tables_dir, policy, as_date(start), as_date(end)).app_holdings.select(
        "date", APP_ID, "digital_service_name", "min_balance")


def signed_app_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed token flows between apps and users (earn/create out, spend in)."""
    return buy.signed_app_flows(Tables(spark, tables_dir).transfers)


def lifetime_net_outflow(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each app's cumulative net outflow as of every ledger day."""
    return _facts(spark, tables_dir, policy).net_outflow
