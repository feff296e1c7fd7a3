"""Restore app labels that ledger rows lack from the wallet registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.functions.columns import APP_ID, APP_NAME


def restore_labels(ledger: DataFrame, wallets: DataFrame) -> DataFrame:
    """``ledger`` with missing app ids and names filled in where the registry knows exactly one.

    A missing id comes from the registry rows of the sending and the receiving wallet, whatever their purpose. A missing name then
    comes from the registry rows of the id. Labels that are there never change.
    """
    columns, known = ledger.columns, wallets.where(F.col("wallet").isNotNull() & F.col(APP_ID).isNotNull())
    for side in ("source", "destination"):
        ids = known.groupBy(F.col("wallet").alias(f"_{side}")).agg(F.min(APP_ID).alias(f"_{side}_low"), F.max(APP_ID).alias(f"_{side}_high"))
        # Rows with an id have no key here, so they match nothing.
        ledger = ledger.join(ids, F.when(F.col(APP_ID).isNull(), F.col(side)) == F.col(f"_{side}"), "left")
    low, high = F.least("_source_low", "_destination_low"), F.greatest("_source_high", "_destination_high")
    ledger = ledger.withColumn(APP_ID, F.coalesce(APP_ID, F.when(low == high, low))).select(*columns)
    names = (wallets.where(F.col(APP_ID).isNotNull()).groupBy(F.col(APP_ID).alias("_id"))
             .agg(F.min(APP_NAME).alias("_name"), F.max(APP_NAME).alias("_last")).where("_name = _last"))
    ledger = ledger.join(names, F.when(F.col(APP_NAME).isNull(), F.col(APP_ID)) == F.col("_id"), "left")
    return ledger.withColumn(APP_NAME, F.coalesce(APP_NAME, "_name")).select(*columns)
