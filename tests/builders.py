"""Build small input tables for tests (all content made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from rewardledger import schemas

LEDGER_DEFAULTS = {c: None for c in schemas.TRANSFERS.fieldNames()}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def transfer(**values) -> dict:
    row = dict(LEDGER_DEFAULTS)
    row.update(values)
    return row


def write_tables(spark: SparkSession, folder: str | None = None, **tables) -> str:
    """Write each named table (list of dicts or tuples) with its declared schema."""
    folder = folder or tempfile.mkdtemp(prefix="tables-")
    for name, schema in schemas.INPUT_TABLES.items():
        rows = tables.get(name, [])
        rows = [tuple(r.get(f) for f in schema.fieldNames()) if isinstance(r, dict) else tuple(r) for r in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
