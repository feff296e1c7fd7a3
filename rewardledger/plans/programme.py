"""The programme as operated: daily runs and weekly payments that share nothing but stored tables.

``run_programme`` does what a scheduler would do day by day: load the ledger, settle each day after the one before it, and pay
each Sunday's report week. What has been paid and deducted is kept in a register, so publishing a week
again, or after payouts were restated, pays only the difference.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewardledger.functions.columns import APP_ID, lit_date
from rewardledger.plans import defaults, ledger, settlement
from rewardledger.plans.facts import LedgerFacts
from rewardledger.policy import DEFAULT_POLICY, Policy, as_date, day_range
from rewardledger.sources.store import Store, new_work_folder, stored
from rewardledger.sources.tables import Tables

REGISTER = T.StructType([
    T.StructField(APP_ID, T.StringType()), T.StructField("publication", T.IntegerType()), T.StructField("wallet", T.StringType()),
    T.StructField("amount", T.DoubleType()), T.StructField("deduction", T.DoubleType()), T.StructField("batch", T.IntegerType()),
    T.StructField("folder", T.StringType()), T.StructField("date", T.DateType()),
])


def sundays(first, last) -> list[dt.date]:
    return day_range(first, last)[::7]


class PaymentRegister:
    """What each app was paid and had deducted, by Sunday and publication, with the files of its payments.

    Payment files are written first, each time to a new folder under the Sunday's dated one, and count once the register lists the
    folder. A publication that stopped halfway has paid nothing, and running it again pays each app once.
    """

    def __init__(self, tables: Tables, root: str, policy: Policy = DEFAULT_POLICY):
        self.tables, self.root, self.policy = tables, root.rstrip("/"), policy
        self.store = Store(tables.spark, f"{self.root}/register", {"payments": REGISTER})

    def rows(self) -> DataFrame:
        return self.store.read("payments")

    def publish(self, payouts: DataFrame, ds: dt.date, publication: int, smallest_first: float = 0.01) -> None:
        """Pay what the week of Sunday ``ds`` still owes by the final ``payouts``.

        A difference under a cent is left alone; a week's first payment may have another limit. Only apps in the directory are
        paid. Deductions are taken once, with an app's first payment.
        """
        first, last = self.policy.report_window(ds)
        due = payouts.where(F.col("date").between(lit_date(first), lit_date(last))).groupBy(APP_ID).agg(F.sum("total_payout").alias("due"))
        so_far = self.rows().groupBy(APP_ID).agg(F.sum(F.when(F.col("date") == lit_date(ds), F.col("amount"))).alias("paid"), F.lit(True).alias("known"))
        owed = self.tables.payout_deductions.groupBy(APP_ID).agg(F.sum("amount").alias("owed"))
        open_amount = F.coalesce("due", F.lit(0.0)) - F.coalesce("paid", F.lit(0.0))
        starts = F.col("paid").isNull() & F.col("due").isNotNull()
        new = (due.join(so_far, APP_ID, "full").withColumn("amount", open_amount)
               .where(F.abs("amount") >= F.when(starts, F.lit(smallest_first)).otherwise(F.lit(0.01)))
               .join(self.tables.app_directory.select(APP_ID, "wallet"), APP_ID).join(owed, APP_ID, "left"))
        # One row for each app that is paid.
        number = F.row_number().over(Window.orderBy(APP_ID))
        folder = f"{self.root}/{ds.isoformat()}/publication-{publication}-{uuid.uuid4().hex[:8]}"
        new = stored(new.select(
            APP_ID, F.lit(publication).cast("int").alias("publication"), "wallet", "amount",
            F.when(F.col("known").isNull(), F.coalesce("owed", F.lit(0.0))).otherwise(F.lit(0.0)).alias("deduction"),
            F.when(number <= self.policy.batch_size, 0).otherwise(1).cast("int").alias("batch"), F.lit(folder).alias("folder"), lit_date(ds).alias("date")), "payments")
        if new.isEmpty():
            return
        new.drop("folder", "date").repartition("batch").write.partitionBy("batch").json(folder)
        self.store.replace_day("payments", self.store.read_day("payments", ds).unionByName(new), ds)


def settle_next_day(spark: SparkSession, tables_dir: str, ds: dt.date, first: dt.date, out: str, policy: Policy = DEFAULT_POLICY,
                    store: Store | None = None, span: LedgerFacts | None = None, calendar: settlement.Calendar | None = None) -> None:
    """One daily run of the programme in ``out``: day ``ds`` from the loaded ledger and what the day before stored.

    Fails if the day before isn't settled, so days can't overtake each other. ``first`` is the programme's first settled day: it
    starts from the payout history, and from holdings rolled from the opening balances. A run over many days passes its ``store``, the
    stored daily changes of its ``span`` and its ``calendar``.
    """
    tables = span.tables if span else Tables(spark, tables_dir, ledger=f"{out}/ledger")
    store, yesterday = store or settlement.payout_store(spark, f"{out}/payouts"), ds - dt.timedelta(days=1)
    if ds > first and yesterday not in store.days("_days"):
        raise RuntimeError(f"{ds} can't be settled before {yesterday}")
    if ds == first and yesterday not in store.days("holding"):
        store.replace_day("holding", LedgerFacts(tables, policy, yesterday, yesterday).holding, yesterday)
    settlement.settle_day_job(spark, tables, store, ds, policy, state=store.read_day("_state", ds).coalesce(1) if ds > first else None,
                              facts=span.of_day(ds) if span else None, calendar=calendar)


def run_programme(spark: SparkSession, tables_dir: str, start=defaults.FIRST_UNSETTLED_DAY, end=defaults.LEDGER_LAST_DAY,
                  first_sunday="2020-02-16", last_sunday="2020-04-12", out: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Settle each day from ``start`` to ``end`` from what earlier runs stored in ``out``, then pay each Sunday's report week.

    Days that ``out`` has settled aren't settled again, and paid weeks aren't paid again, so an interrupted programme goes on where
    it stopped. The ledger is reduced once for all of these days; a day then reads its own changes and what the day before stored.
    Returns a row for each payment: Sunday, app, wallet, amount before deduction, deduction and batch.
    """
    out, start, end = out or new_work_folder(spark, "programme"), as_date(start), as_date(end)
    tables = Tables(spark, tables_dir, ledger=f"{out}/ledger")
    if not tables.ledger.days("transfers"):
        ledger.load_ledger(spark, tables_dir, f"{out}/ledger")
    store = settlement.payout_store(spark, f"{out}/payouts").alone()
    missing = [ds for ds in day_range(start, end) if ds not in store.days("_days")]
    if missing:
        span = LedgerFacts(Tables(spark, tables_dir, ledger=f"{out}/ledger"), policy, missing[0], missing[-1]).store_daily_changes()
        calendar = settlement.Calendar(tables, policy, missing[-1])
        for ds in missing:
            settle_next_day(spark, tables_dir, ds, start, out, policy, store, span, calendar)
        span.release()
    payouts = stored(tables.payout_history.where(F.col("date") < lit_date(start)).unionByName(store.read("payouts", start, end)), "final-payouts")
    register = PaymentRegister(tables, out, policy)
    for ds in sundays(first_sunday, last_sunday):
        register.publish(payouts, ds, 1, smallest_first=0.0)
    return register.rows().select(F.col("date").alias("ds"), APP_ID, "wallet", F.col("amount").alias("total_payout"), "deduction", "batch")


def payment_register(spark: SparkSession, tables_dir: str, first_sunday="2020-01-19", last_sunday="2020-02-16", restate_from=defaults.RERUN_DAY,
                     out: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Pay each Sunday's week from the stored payouts, restate the payouts, and publish the same weeks again.

    Returns the register: the first publication pays what was due, the second one the differences. A negative amount is to be paid back.
    """
    out, tables = out or new_work_folder(spark, "payment-register"), Tables(spark, tables_dir)
    register = PaymentRegister(tables, out, policy)
    for ds in sundays(first_sunday, last_sunday):
        register.publish(tables.payout_history, ds, 1)
    settlement.restate_payouts(spark, tables_dir, restate_from, f"{out}/payouts", policy)
    restated = stored(settlement.payout_store(spark, f"{out}/payouts").read("payouts"), "restated-payouts")
    for ds in sundays(first_sunday, last_sunday):
        register.publish(restated, ds, 2)
    return register.rows().select(F.col("date").alias("ds"), APP_ID, "publication", "wallet", "amount", "deduction")


def backfill_missing_days(spark: SparkSession, tables_dir: str, start=defaults.LEDGER_FIRST_DAY, end=defaults.SETTLED_THROUGH,
                          out: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Settle the days from ``start`` to ``end`` that the stored payouts lack; returns the rows added to them.

    A new ``out`` starts as the payout history. Stored days keep their rows, also those after a filled day. A missing day is
    settled from all payouts before it, earlier filled days included, and enters all daily tables at once. So a day that a stopped run
    left out is still missing everywhere, and running the job again adds nothing.
    """
    tables, start, end = Tables(spark, tables_dir), as_date(start), as_date(end)
    store = settlement.settled_store(spark, tables, out, "backfill")
    present = {r["date"] for r in tables.payout_history.select("date").distinct().collect()}
    for ds in day_range(start, end):
        if ds not in present and ds not in store.days("_days"):
            settlement.settle_day_job(spark, tables, store, ds, policy, store.read("payouts", end=ds - dt.timedelta(days=1)))
    return store.read("payouts", start, end).where(~F.col("date").isin(sorted(present)) if present else F.lit(True))
