"""Incrementally maintained views over a streamed ledger.

Each micro-batch is reduced to partial results by key (e.g. one row per day, app and
sender), and these are merged into a stored state: sums add up, greatest names stay the
greatest. Only the days that the batch touched are read, merged and written, and the view is
refreshed for those days alone. Spark's own streaming state stays empty, so a late row of any
age counts, and nothing grows but the state tables themselves.

A day's state has two slots. A batch writes the slot that doesn't hold the newest earlier
state, so a batch that was interrupted and runs again finds its starting point untouched and
counts once, and there are never more than two copies of a day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rewardledger import schemas


def ledger_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ledger files at ``path`` (a folder or a glob) in arrival order."""
    reader = spark.readStream.schema(schemas.TRANSFERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def ledger_glob(tables_dir: str) -> str:
    """Glob naming exactly the ledger file of a tables folder."""
    return f"{tables_dir.rstrip('/')}/transfers.parque[t]"


def any_of(column: str, values: list) -> Column:
    """Whether ``column`` is one of ``values``; null is a value like others."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


class IncrementalView:
    """A view kept current from a streaming DataFrame.

    ``reduce`` turns ledger rows into one row per key: ``date``, other keys, and values.
    ``merge`` names, for each value, the aggregate that joins two partial values (``F.sum`` or
    ``F.max``). ``refresh`` gets the merged rows of the touched days and those days, and returns the
    view's rows for them. With ``whole`` it gets the rows of all days, and the view is replaced.
    """

    def __init__(self, spark: SparkSession, folder: str, reduce: Callable[[DataFrame], DataFrame],
                 merge: dict[str, Callable[[str], Column]], refresh: Callable[[DataFrame, list], DataFrame],
                 whole: bool = False):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.reduce, self.merge, self.refresh, self.whole = reduce, merge, refresh, whole

    @property
    def state_path(self) -> str:
        return f"{self.folder}/state"

    @property
    def output_path(self) -> str:
        return f"{self.folder}/view"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.folder}/checkpoint"

    def _state(self, schema: T.StructType, before: int) -> DataFrame:
        """Each day's newest state among those of batches before ``before``, with its ``_slot``."""
        fields = [*schema.fields, T.StructField("_batch", T.LongType()), T.StructField("_slot", T.IntegerType())]
        try:
            state = self.spark.read.schema(T.StructType(fields)).parquet(self.state_path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], T.StructType(fields))
        state = state.where(F.col("_batch") < before)
        # At most two rows a day.
        newest = state.groupBy("date").agg(F.max("_batch").alias("_newest")).withColumnRenamed("date", "_day")
        same = F.col("date").eqNullSafe(F.col("_day")) & (F.col("_batch") == F.col("_newest"))
        return state.join(newest, same, "left_semi")

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        partial = self.reduce(batch).persist()
        try:
            touched = [r[0] for r in partial.select("date").distinct().collect()]
            if not touched:
                return
            schema = partial.schema
            keys = [c for c in schema.fieldNames() if c not in self.merge]
            old = self._state(schema, batch_id).where(any_of("date", touched))
            taken = old.groupBy("date").agg(F.max("_slot").alias("_taken")).withColumnRenamed("date", "_day")
            merged = (old.select(*schema.fieldNames()).unionByName(partial)
                      .groupBy(*keys).agg(*[how(c).alias(c) for c, how in self.merge.items()]))
            merged = (merged.join(taken, F.col("date").eqNullSafe(F.col("_day")), "left")
                      .withColumn("_slot", F.lit(1) - F.coalesce("_taken", F.lit(1))).drop("_day", "_taken")
                      .withColumn("_batch", F.lit(batch_id).cast("long")))
            self._write_days(merged, ["date", "_slot"], self.state_path)
        finally:
            partial.unpersist()
        state = self._state(schema, batch_id + 1).select(*schema.fieldNames())
        if self.whole:
            self.refresh(state, touched).write.mode("overwrite").parquet(self.output_path)
        else:
            self._write_days(self.refresh(state.where(any_of("date", touched)), touched), ["date"], self.output_path)

    @staticmethod
    def _write_days(rows: DataFrame, parts: list[str], path: str) -> None:
        """Replace the partitions that ``rows`` has; a large day is written by several tasks."""
        (rows.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(path))

    def start(self, rows: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start maintaining the view from the streamed ledger ``rows``."""
        writer = rows.writeStream.foreachBatch(self._handle).option("checkpointLocation", self.checkpoint_path)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def run(self, rows: DataFrame) -> DataFrame:
        """Process everything available, then return the view."""
        self.start(rows, available_now=True).awaitTermination()
        if self.exists():
            return self.spark.read.parquet(self.output_path)
        nothing = self.reduce(self.spark.createDataFrame([], rows.schema))
        return self.refresh(nothing, [])

    def read(self, schema: T.StructType) -> DataFrame:
        """The view's rows so far; none before the first batch."""
        return self.spark.read.schema(schema).parquet(self.output_path) if self.exists() else self.spark.createDataFrame([], schema)

    def exists(self) -> bool:
        """Whether a batch with rows has written the view."""
        try:
            self.spark.read.parquet(self.output_path)
        except AnalysisException as err:
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise
        return True


class ViewGroup:
    """Several views kept current by one stream, and an output that joins them.

    ``combine`` gets the earliest day that a batch touched (None for all) and returns the output's rows from that day on. Views and
    output can be written again by a batch that is repeated, and the stream moves on only when all of them are done.
    """

    def __init__(self, spark: SparkSession, folder: str, views: list[IncrementalView], combine: Callable[[dt.date | None], DataFrame]):
        self.spark, self.folder, self.views, self.combine = spark, folder.rstrip("/"), views, combine

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            first = batch.agg(F.min("date")).first()[0]
            if first is not None:
                for view in self.views:
                    view._handle(batch, batch_id)
                IncrementalView._write_days(self.combine(first), ["date"], f"{self.folder}/output")
        finally:
            batch.unpersist()

    def run(self, rows: DataFrame) -> DataFrame:
        """Process everything available, then return the output."""
        stream = rows.writeStream.foreachBatch(self._handle).option("checkpointLocation", f"{self.folder}/checkpoint")
        stream.trigger(availableNow=True).start().awaitTermination()
        schema = self.combine(None).schema
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/output").select(*schema.fieldNames())
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
