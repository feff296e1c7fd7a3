"""Typed reads of the programme's input tables.

Every table is read with its declared schema. Before the read, the file schema
(taken from Parquet footers only, no data scan) is checked against the declared
one, so a missing or mistyped column fails the load instead of silently turning
into NULLs.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rewardledger import schemas
from rewardledger.sources.store import Store


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, name: str = "",
               strict: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; with ``strict``, fail on schema drift."""
    if strict:
        check_schema(spark.read.parquet(path).schema, schema, name or path)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy accessor for the input tables stored under one folder.

    ``Tables(spark, root).transfers`` reads ``<root>/transfers.parquet`` with the
    declared ledger schema. Each table is read once per accessor. With ``ledger``, the
    folder of a loaded ledger, transfers are read from there by date, and ``app_days``
    has the stored totals that follow from them.
    """

    def __init__(self, spark: SparkSession, root: str, strict: bool = True, ledger: str | None = None):
        self.spark = spark
        self.root = root
        self.strict = strict
        self.ledger = None if ledger is None else Store(spark, ledger, schemas.LEDGER_TABLES)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.root, name), schemas.INPUT_TABLES[name],
                          name, self.strict)

    @functools.cached_property
    def transfers(self) -> DataFrame:
        if self.ledger is None:
            return self.read("transfers")
        if self.strict:
            check_schema(self._loaded.file_schema("transfers"), schemas.TRANSFERS, "transfers")
        return self._loaded.read("transfers")

    @functools.cached_property
    def _loaded(self) -> Store:
        return self.ledger.alone()

    @functools.cached_property
    def app_days(self) -> DataFrame | None:
        """Stored totals by day, app and name of a loaded ledger; None without one."""
        return None if self.ledger is None else self._loaded.read("app_days")

    @functools.cached_property
    def developer_wallets(self) -> DataFrame:
        return self.read("developer_wallets")

    @functools.cached_property
    def opening_balances(self) -> DataFrame:
        return self.read("opening_balances")

    @functools.cached_property
    def track_proportions(self) -> DataFrame:
        return self.read("track_proportions")

    @functools.cached_property
    def carryover_additions(self) -> DataFrame:
        return self.read("carryover_additions")

    @functools.cached_property
    def legacy_payouts(self) -> DataFrame:
        return self.read("legacy_payouts")

    @functools.cached_property
    def app_directory(self) -> DataFrame:
        return self.read("app_directory")

    @functools.cached_property
    def payout_history(self) -> DataFrame:
        return self.read("payout_history")

    @functools.cached_property
    def payout_deductions(self) -> DataFrame:
        return self.read("payout_deductions")
