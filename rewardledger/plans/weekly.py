"""Weekly reporting job and its parts.

For run date ``ds`` the report covers ``ds - 21`` to ``ds - 15``. Stored final
payouts (by default the payout history table) feed the totals; the ledger
feeds the spender, holding and buy-demand snapshots of the same seven days.
``weekly_report`` writes every output under ``<out>/<ds>/``; rerunning it
replaces the same files. A job for one output writes that output there alone.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardledger.functions.columns import APP_ID, APP_NAME, lit_date, money_text
from rewardledger.operators import payments, report
from rewardledger.plans import defaults
from rewardledger.plans.facts import LedgerFacts
from rewardledger.plans.payouts import rules_from_history
from rewardledger.plans.settlement import payout_store, payouts_before
from rewardledger.policy import DEFAULT_POLICY, Policy, as_date, day_range
from rewardledger.sources.store import at_once, new_work_folder, stored
from rewardledger.sources.tables import Tables

DS = defaults.WEEKLY_REPORT_DAY


class Week:
    """Lazy frames of one report week.

    ``settled`` is the folder where the daily job stores its tables. If it has all days of the week, the report reads them there
    and never touches the ledger. Otherwise spenders, holdings and buy demand are computed from the ledger.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, ds=DS, policy: Policy = DEFAULT_POLICY,
                 payouts: DataFrame | None = None, settled: str | None = None):
        self.spark, self.policy = spark, policy
        self.ds = as_date(ds)
        self.first, self.last = policy.report_window(self.ds)
        self.tables = Tables(spark, tables_dir)
        self.stored, self.settled = self.tables.payout_history if payouts is None else payouts, None
        if settled is not None:
            store = payout_store(spark, settled).alone()
            self.stored = payouts_before(self.tables, store, self.ds)
            if store.days("_days").issuperset(day_range(self.first, self.last)):
                self.settled = store

    def _days(self, table: str) -> DataFrame:
        return self.settled.read(table, self.first, self.last)

    @functools.cached_property
    def facts(self) -> LedgerFacts:
        return LedgerFacts(self.tables, self.policy, self.first, self.last)

    def totals(self) -> DataFrame:
        return report.weekly_totals(report.report_window(self.stored, self.first, self.last),
                                    self.tables.app_directory)

    def payouts_by_date(self) -> DataFrame:
        return report.weekly_payouts_by_date(report.report_window(self.stored, self.first, self.last))

    def spenders(self) -> DataFrame:
        return report.weekly_spenders(self._days("spender_buckets") if self.settled else self.facts.spender_buckets)

    def holdings(self) -> DataFrame:
        return report.weekly_holdings(self._days("holding") if self.settled else self.facts.holding)

    def buying(self) -> DataFrame:
        if self.settled:
            return report.weekly_buying(self._days("buy_demand"))
        return report.weekly_buying(rules_from_history(self.facts, self.stored, self.first, self.last).buy_demand)

    def prior_payouts(self) -> DataFrame:
        return report.weekly_prior_payouts(self.stored, self.tables.legacy_payouts, self.first)

    def leaderboard(self, totals: DataFrame | None = None) -> DataFrame:
        return report.leaderboard(self.totals() if totals is None else totals)

    def leaderboard_document(self, totals: DataFrame | None = None) -> DataFrame:
        return report.leaderboard_document(self.leaderboard(totals), self.first, self.last)

    def instructions(self, totals: DataFrame | None = None) -> DataFrame:
        return payments.payment_instructions(self.totals() if totals is None else totals,
                                             self.tables.payout_deductions)

    def batches(self, totals: DataFrame | None = None) -> DataFrame:
        return payments.payment_batches(self.instructions(totals), self.policy.batch_size)

    def manifest(self, source: str, sequence: int, totals: DataFrame | None = None) -> DataFrame:
        return payments.batch_manifest(self.batches(totals), source, sequence, self.policy.fee_per_payment)

    def grid(self, kind: str, frame: DataFrame | None = None) -> DataFrame:
        measures, build = {
            "payout": (report.PAYOUT_MEASURES, self.payouts_by_date),
            "spender": (report.SPENDER_MEASURES, self.spenders),
            "holding": (report.HOLDING_MEASURES, self.holdings),
            "buying": (report.BUYING_MEASURES, self.buying),
        }[kind]
        return report.daily_grid(build() if frame is None else frame, measures, self.first,
                                 self.policy.report_days)


#: Snapshot tables and what fills them.
SNAPSHOTS = {
    "total_payouts": Week.totals, "payouts_by_date": Week.payouts_by_date, "spenders": Week.spenders,
    "holdings": Week.holdings, "buying": Week.buying, "prior_payouts": Week.prior_payouts,
}
#: Sheets of the workbook: their snapshot, labels and measures.
SHEETS = {
    "Summary": ("total_payouts", (APP_NAME, "wallet"), report.PAYOUT_MEASURES),
    "Prior": ("prior_payouts", (), ("prior_payout",)),
    "Payouts": ("payouts_by_date", ("date",), report.PAYOUT_MEASURES),
    "Spend": ("spenders", ("date",), report.SPENDER_MEASURES),
    "Hold": ("holdings", ("date",), report.HOLDING_MEASURES),
    "Buy": ("buying", ("date",), report.BUYING_MEASURES),
}


class WeekFiles:
    """Writes the week's tables and files under ``root``, each replaced as a whole.

    ``paths`` names what was written. Files are made from the snapshot tables where this run writes
    them, so they agree.
    """

    def __init__(self, week: Week, root: str):
        self.week, self.root, self.paths, self.frames = week, root, {}, {}

    def snapshot(self, name: str) -> DataFrame:
        """Write the snapshot table ``name``, and read it back."""
        self.paths[name] = f"{self.root}/snapshots/{name}"
        SNAPSHOTS[name](self.week).write.mode("overwrite").parquet(self.paths[name])
        self.frames[name] = self.week.spark.read.parquet(self.paths[name])
        return self.frames[name]

    def rows(self, name: str) -> DataFrame:
        """The rows of the snapshot ``name``, computed once; a table of an earlier run isn't touched."""
        if name not in self.frames:
            self.frames[name] = stored(SNAPSHOTS[name](self.week), name)
        return self.frames[name]

    def csv(self, name: str, rows: DataFrame) -> DataFrame:
        """One CSV file with a header that keeps values' spaces as they are. Returns ``rows``."""
        self.paths[name] = f"{self.root}/{name}"
        (rows.coalesce(1).write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(self.paths[name]))
        return rows

    def payout_csv(self) -> DataFrame:
        return self.csv("payout_csv", report.payout_csv(self.rows("total_payouts")))

    def leaderboard_json(self) -> DataFrame:
        """The leaderboard as one JSON file."""
        doc = report.leaderboard_json(self.week.leaderboard_document(self.rows("total_payouts")))
        self.paths["leaderboard_json"] = f"{self.root}/leaderboard_json"
        doc.coalesce(1).write.mode("overwrite").text(self.paths["leaderboard_json"])
        return doc

    def batch_manifest(self, source: str, account_sequence: int) -> DataFrame:
        """A JSON file for each payment batch."""
        batches = self.week.manifest(source, account_sequence, self.rows("total_payouts"))
        self.paths["batch_manifests"] = f"{self.root}/batch_manifests"
        batches.repartition("batch").write.mode("overwrite").partitionBy("batch").json(self.paths["batch_manifests"])
        return batches

    def workbook(self) -> DataFrame:
        """A CSV file for each sheet, with two decimals and no contact details. Returns every number, unrounded."""
        numbers = None
        for sheet, (snapshot, labels, measures) in SHEETS.items():
            rows = self.rows(snapshot)
            self.csv(f"workbook/{sheet}", rows.select(APP_ID, *labels, *[money_text(F.col(m)).alias(m) for m in measures]).orderBy(APP_ID, *labels))
            day = F.col("date") if "date" in labels else lit_date(self.week.first)
            cells = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
            part = rows.select(F.lit(sheet).alias("sheet"), APP_ID, day.alias("day"), cells)
            numbers = part if numbers is None else numbers.unionByName(part)
        return numbers.where("value IS NOT NULL")

    def everything(self, source: str, account_sequence: int) -> dict[str, str]:
        """Write all outputs of the week, and return name -> path."""
        if not self.week.settled:
            self.week.facts.store_app_facts()
        at_once([functools.partial(self.snapshot, name) for name in SNAPSHOTS])
        self.payout_csv()
        self.csv("summary_csv", report.redacted_summary(self.rows("total_payouts")))
        for kind, name in (("payout", "payouts_by_date"), ("spender", "spenders"), ("holding", "holdings"), ("buying", "buying")):
            self.csv(f"{kind}_grid", self.week.grid(kind, self.rows(name)).orderBy(APP_ID))
        self.csv("prior_payouts_csv", self.rows("prior_payouts").orderBy(APP_ID))
        self.leaderboard_json()
        self.batch_manifest(source, account_sequence)
        return self.paths


def _week(spark, tables_dir, ds=DS) -> Week:
    return Week(spark, tables_dir, ds)


def _files(spark, tables_dir, ds=DS, out=None, settled=None) -> WeekFiles:
    week = Week(spark, tables_dir, ds, settled=settled)
    return WeekFiles(week, _dated(out or new_work_folder(spark, "weekly"), ds))


def _dated(out: str, ds) -> str:
    return f"{out.rstrip('/')}/{as_date(ds).isoformat()}"


def weekly_totals(spark: SparkSession, tables_dir: str, ds=DS, out: str | None = None) -> DataFrame:
    """Per app, the week's summed payouts per track with payee details; replaces the snapshot table."""
    return _files(spark, tables_dir, ds, out).snapshot("total_payouts")


def weekly_payouts_by_date(spark: SparkSession, tables_dir: str, ds=DS, out: str | None = None) -> DataFrame:
    """The week's daily final payouts per app; replaces the snapshot table."""
    return _files(spark, tables_dir, ds, out).snapshot("payouts_by_date")


def weekly_spenders(spark: SparkSession, tables_dir: str, ds=DS, out: str | None = None) -> DataFrame:
    """The week's daily active-spender counts and tiers per app; replaces the snapshot table."""
    return _files(spark, tables_dir, ds, out).snapshot("spenders")


def weekly_holdings(spark: SparkSession, tables_dir: str, ds=DS, out: str | None = None) -> DataFrame:
    """The week's daily holdings per app (uncapped); replaces the snapshot table."""
    return _files(spark, tables_dir, ds, out).snapshot("holdings")


def weekly_buying(spark: SparkSession, tables_dir: str, ds=DS, out: str | None = None) -> DataFrame:
    """The week's daily buy-demand figures per app, with report column names; replaces the snapshot table."""
    return _files(spark, tables_dir, ds, out).snapshot("buying")


def weekly_prior_payouts(spark: SparkSession, tables_dir: str, ds=DS, out: str | None = None) -> DataFrame:
    """Each app's lifetime payouts as of the week's first day; replaces the snapshot table."""
    return _files(spark, tables_dir, ds, out).snapshot("prior_payouts")


def redacted_summary(spark: SparkSession, tables_dir: str, ds=DS) -> DataFrame:
    """The week's totals without contact details."""
    return report.redacted_summary(_week(spark, tables_dir, ds).totals())


def leaderboard(spark: SparkSession, tables_dir: str, ds=DS) -> DataFrame:
    """Apps ranked by the week's total payout."""
    return _week(spark, tables_dir, ds).leaderboard()


def leaderboard_document(spark: SparkSession, tables_dir: str, ds=DS) -> DataFrame:
    """The leaderboard as one nested document."""
    return _week(spark, tables_dir, ds).leaderboard_document()


def leaderboard_json(spark: SparkSession, tables_dir: str, ds=DS, out: str | None = None) -> DataFrame:
    """The leaderboard document as JSON text."""
    return _files(spark, tables_dir, ds, out).leaderboard_json()


def payment_instructions(spark: SparkSession, tables_dir: str, ds=DS) -> DataFrame:
    """One payment per payee: rounded total less deductions."""
    return _week(spark, tables_dir, ds).instructions()


def payment_batches(spark: SparkSession, tables_dir: str, ds=DS) -> DataFrame:
    """Payments split into disjoint batches."""
    return _week(spark, tables_dir, ds).batches()


def batch_manifest(spark: SparkSession, tables_dir: str, ds=DS, source: str = defaults.PAYOUT_SOURCE_WALLET,
                   account_sequence: int = defaults.ACCOUNT_SEQUENCE, out: str | None = None) -> DataFrame:
    """Each payment batch as an unsigned transaction description."""
    return _files(spark, tables_dir, ds, out).batch_manifest(source, account_sequence)


def payout_csv(spark: SparkSession, tables_dir: str, ds=DS, out: str | None = None) -> DataFrame:
    """Rows of the weekly payout sheet (money as two-decimal text, contacts included)."""
    return _files(spark, tables_dir, ds, out).payout_csv()


def payout_grid(spark: SparkSession, tables_dir: str, ds=DS) -> DataFrame:
    """Grid of the week's daily payouts per app."""
    return _week(spark, tables_dir, ds).grid("payout")


def spender_grid(spark: SparkSession, tables_dir: str, ds=DS) -> DataFrame:
    """Grid of the week's daily spender counts and tiers per app."""
    return _week(spark, tables_dir, ds).grid("spender")


def holding_grid(spark: SparkSession, tables_dir: str, ds=DS) -> DataFrame:
    """Grid of the week's daily holdings per app."""
    return _week(spark, tables_dir, ds).grid("holding")


def buying_grid(spark: SparkSession, tables_dir: str, ds=DS) -> DataFrame:
    """Grid of the week's daily buy-demand figures per app."""
    return _week(spark, tables_dir, ds).grid("buying")


def payout_workbook(spark: SparkSession, tables_dir: str, ds=DS, out: str | None = None) -> DataFrame:
    """Publish the payments team's sheets: the summary, lifetime prior payouts, and each track's daily inputs.

    Returns one row for each number: sheet, app, day, measure and unrounded value.
    """
    return _files(spark, tables_dir, ds, out).workbook()


def weekly_report(spark: SparkSession, tables_dir: str, ds=DS, out: str | None = None,
                  source: str = defaults.PAYOUT_SOURCE_WALLET,
                  account_sequence: int = defaults.ACCOUNT_SEQUENCE, settled: str | None = None) -> DataFrame:
    """Weekly reporting job: writes the week's outputs, returns the stored totals.

    Pass the daily job's folder as ``settled`` to report what it stored.
    """
    files = _files(spark, tables_dir, ds, out, settled)
    files.everything(source, account_sequence)
    return files.rows("total_payouts")


BUNDLE = T.StructType([
    T.StructField("artifact", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("week_start", T.DateType()),
    T.StructField("week_end", T.DateType()), T.StructField("published_at", T.TimestampType()),
])


def publish_report_bundle(spark: SparkSession, tables_dir: str, ds=DS, out: str | None = None,
                          source: str = defaults.PAYOUT_SOURCE_WALLET,
                          account_sequence: int = defaults.ACCOUNT_SEQUENCE, settled: str | None = None) -> DataFrame:
    """Publish the week's files as a new edition under one dated folder, and list them.

    An edition has a folder of its own. Each artifact is read back and its rows are counted, and the list is written
    last, so ``latest_bundle`` only ever names complete editions, whatever run fails.
    """
    week, out = Week(spark, tables_dir, ds, settled=settled), out or new_work_folder(spark, "weekly")
    paths = WeekFiles(week, f"{_dated(out, ds)}/edition-{uuid.uuid4().hex[:12]}").everything(source, account_sequence)
    rows = []
    for name, path in sorted(paths.items()):
        if name in SNAPSHOTS:
            found = spark.read.parquet(path)
        elif name == "leaderboard_json":
            found = spark.read.text(path)
        else:
            found = spark.read.json(path) if name == "batch_manifests" else spark.read.option("header", True).csv(path)
        rows.append((name, path, found.count(), week.first, week.last, None))
    listed = spark.createDataFrame(rows, BUNDLE).withColumn("published_at", F.current_timestamp())
    listed.coalesce(1).write.mode("append").parquet(f"{_dated(out, ds)}/editions")
    return latest_bundle(spark, out, ds)


def latest_bundle(spark: SparkSession, out: str, ds=DS) -> DataFrame:
    """The artifacts of the newest complete edition of the report of ``ds``."""
    editions = spark.read.schema(BUNDLE).parquet(f"{_dated(out, ds)}/editions")
    return editions.join(editions.agg(F.max("published_at").alias("published_at")), "published_at", "left_semi").select(*BUNDLE.fieldNames())
