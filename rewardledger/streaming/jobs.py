"""Streaming versions of the ledger facts, kept current as ledger rows arrive.

Each job streams the ledger files in arrival order (any batch size), keeps its
progress in a checkpoint folder and merged partial results in a state table, and maintains an
output table that, once all input is processed, equals the batch query of the same
name. Rows may arrive late or repeated; none is dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardledger.functions.columns import APP_ID, APP_NAME
from rewardledger.operators import buy, daily, eligibility, hold, monitoring, spend
from rewardledger.plans import defaults
from rewardledger.plans.facts import app_name_days
from rewardledger.policy import DEFAULT_POLICY, Policy, as_date
from rewardledger.schemas import HOLDING, LEDGER_TABLES, SPENDER_BUCKETS
from rewardledger.sources.store import new_work_folder
from rewardledger.sources.tables import Tables
from rewardledger.streaming.incremental import IncrementalView, ViewGroup, ledger_glob, ledger_stream


def _source(spark, tables_dir, source_path, max_files):
    return ledger_stream(spark, source_path or ledger_glob(tables_dir), max_files)


def _folder(spark, out, name):
    return out or new_work_folder(spark, f"stream-{name}")


def stream_spender_tiers(spark: SparkSession, tables_dir: str, out: str | None = None,
                         source_path: str | None = None, max_files_per_trigger: int | None = None,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Daily active spenders and tiers per app over the streamed ledger."""
    view = IncrementalView(spark, _folder(spark, out, "spender-tiers"), lambda rows: spend.spender_totals(rows, policy),
                           {"amount": F.sum, APP_NAME: F.max}, lambda totals, _: spend.spender_tiers(totals, policy))
    rows = _source(spark, tables_dir, source_path, max_files_per_trigger)
    return view.run(rows).select("date", APP_ID, APP_NAME, "das", *spend.TIER_COLUMNS)


def stream_active_apps(spark: SparkSession, tables_dir: str, out: str | None = None,
                       source_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Active apps per day over the streamed ledger."""
    def reduce(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(APP_ID).isNotNull()).groupBy("date", APP_ID).agg(F.count(F.lit(1)).alias("rows"))

    view = IncrementalView(spark, _folder(spark, out, "active-apps"), reduce, {"rows": F.sum},
                           lambda apps, _: apps.select("date", APP_ID))
    return view.run(_source(spark, tables_dir, source_path, max_files_per_trigger)).select("date", APP_ID)


def stream_app_net_flow(spark: SparkSession, tables_dir: str, out: str | None = None,
                        source_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running lifetime net outflow per app over the streamed ledger.

    The state has one row per app and day, which a batch sums up anew.
    """
    merge = {"earn_minus_spends": F.sum, APP_NAME: F.max}

    def reduce(rows: DataFrame) -> DataFrame:
        flows = buy.signed_app_flows(rows).where(F.col(APP_ID).isNotNull())
        return flows.groupBy("date", APP_ID).agg(F.sum("amount").alias("earn_minus_spends"), F.max(APP_NAME).alias(APP_NAME))

    view = IncrementalView(spark, _folder(spark, out, "net-flow"), reduce, merge,
                           lambda days, _: days.groupBy(APP_ID).agg(*[how(c).alias(c) for c, how in merge.items()]), whole=True)
    return view.run(_source(spark, tables_dir, source_path, max_files_per_trigger)).select(APP_ID, APP_NAME, "earn_minus_spends")


def stream_ledger_quality(spark: SparkSession, tables_dir: str, out: str | None = None,
                          source_path: str | None = None, max_files_per_trigger: int | None = None,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per-day ledger quality counts over the streamed ledger.

    The state has a 128-bit digest of each distinct row instead of the row, so a row repeated
    across batches is still counted as repeated.
    """
    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy("date", *monitoring.row_digest()).agg(*monitoring.quality_counts(policy))

    def refresh(digests: DataFrame, _) -> DataFrame:
        return digests.groupBy("date").agg(*[F.sum(c).alias(c) for c in monitoring.ROW_COUNTS],
                                           (F.sum("rows") - F.count(F.lit(1))).alias("repeated_rows"))

    view = IncrementalView(spark, _folder(spark, out, "quality"), reduce, dict.fromkeys(monitoring.ROW_COUNTS, F.sum), refresh)
    return view.run(_source(spark, tables_dir, source_path, max_files_per_trigger)).select("date", *monitoring.QUALITY_COUNTS)


ACTIVITY_AMOUNTS = ("spend", "earn", "p2p", "other")


def stream_daily_app_activity(spark: SparkSession, tables_dir: str, out: str | None = None,
                              source_path: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Dashboard facts per app and day over the streamed ledger; exact distinct users."""
    sums = ["transfers", *(f"{k}_amount" for k in ACTIVITY_AMOUNTS), "creates"]

    def reduce(rows: DataFrame) -> DataFrame:
        t = F.col("tx_type")
        return rows.where(F.col(APP_ID).isNotNull()).groupBy("date", APP_ID, "user_wallet_id").agg(
            F.count(F.lit(1)).alias("transfers"),
            *[F.sum(F.when(t == k, F.col("amount"))).alias(f"{k}_amount") for k in ACTIVITY_AMOUNTS],
            F.count_if(t == "create").alias("creates"))

    def refresh(users: DataFrame, _) -> DataFrame:
        return users.groupBy("date", APP_ID).agg(
            F.sum("transfers").alias("transfers"), F.count("user_wallet_id").alias("users"),
            *[F.coalesce(F.sum(f"{k}_amount"), F.lit(0.0)).alias(f"{k}_amount") for k in ACTIVITY_AMOUNTS],
            F.sum("creates").alias("creates"))

    view = IncrementalView(spark, _folder(spark, out, "activity"), reduce, dict.fromkeys(sums, F.sum), refresh)
    return view.run(_source(spark, tables_dir, source_path, max_files_per_trigger)).select(
        "date", APP_ID, "transfers", "users", *[f"{k}_amount" for k in ACTIVITY_AMOUNTS], "creates")


def holding_view(spark: SparkSession, tables: Tables, folder: str, start: dt.date, end: dt.date, policy: Policy) -> IncrementalView:
    """Tracked wallets' daily holding rows, kept current.

    The state keeps each tracked wallet's netted transaction steps. A batch recomputes the
    low and net of the days it touched into a wallet-day table, then re-rolls
    the holdings from the earliest touched day on: a late leg changes its own
    day and every later day of that wallet. Wallet-day rows are app-scale
    (registry wallets x days), so the roll itself is small.
    """
    tracked = eligibility.tracked_wallets(tables.developer_wallets, policy)
    wallet_days = f"{folder}/wallet_days"

    def refresh(steps: DataFrame, touched: list) -> DataFrame:
        changes = hold.wallet_day_changes(steps, policy)
        (changes.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(wallet_days))
        every_day = spark.read.schema(changes.schema).parquet(wallet_days)
        rolled = hold.roll_holdings(tables.opening_balances, every_day, start, end)
        # The first write has every day, also those before the first row of the ledger.
        first = min(touched) if touched and view.exists() else start
        return rolled.where(F.col("date") >= F.lit(max(first, start)))

    view = IncrementalView(spark, folder, lambda rows: hold.balance_steps(hold.wallet_legs(rows, tracked)), {"amount": F.sum}, refresh)
    return view


def stream_roll_holdings(spark: SparkSession, tables_dir: str, out: str | None = None,
                         source_path: str | None = None, max_files_per_trigger: int | None = None,
                         start=defaults.LEDGER_FIRST_DAY, end=defaults.LEDGER_LAST_DAY,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Tracked wallets' daily holding rows over the streamed ledger."""
    start, end = as_date(start), as_date(end)
    view = holding_view(spark, Tables(spark, tables_dir), _folder(spark, out, "holding"), start, end, policy)
    out_df = view.run(_source(spark, tables_dir, source_path, max_files_per_trigger))
    return out_df.where(F.col("date").between(F.lit(start), F.lit(end))).select(*hold.HOLDING_COLUMNS)


def stream_settlement_inputs(spark: SparkSession, tables_dir: str, out: str | None = None,
                             source_path: str | None = None, max_files_per_trigger: int | None = None,
                             start=defaults.LEDGER_FIRST_DAY, end=defaults.LEDGER_LAST_DAY,
                             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What the payout rules need to know of each active app and day, over the streamed ledger.

    One stream keeps three tables current: spender tiers by day and app, ledger totals by day, app and name, and wallets' holdings.
    Each batch then writes the inputs again from its earliest day on, because a late row changes the holdings and the net outflow of
    all later days. A day can settle as soon as its last rows are in (``settlement.settle_inputs``).
    """
    tables, folder, start, end = Tables(spark, tables_dir), _folder(spark, out, "settlement-inputs"), as_date(start), as_date(end)
    buckets = IncrementalView(spark, f"{folder}/spenders", lambda rows: spend.spender_totals(rows, policy), {"amount": F.sum, APP_NAME: F.max},
                              lambda totals, _: spend.spender_buckets(spend.spender_tiers(totals, policy), policy))
    days = IncrementalView(spark, f"{folder}/app_days", app_name_days, {"net": F.sum, "flows": F.max}, lambda merged, _: merged)
    holding = holding_view(spark, tables, f"{folder}/holding", start, end, policy)

    def combine(first: dt.date | None) -> DataFrame:
        inputs = daily.settlement_inputs(daily.app_totals(days.read(LEDGER_TABLES["app_days"]), policy), buckets.read(SPENDER_BUCKETS), holding.read(HOLDING), policy)
        return inputs if first is None else inputs.where(F.col("date") >= F.lit(first))

    views = ViewGroup(spark, folder, [buckets, days, holding], combine)
    return views.run(_source(spark, tables_dir, source_path, max_files_per_trigger))
