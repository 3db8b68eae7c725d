"""Stores for stream output that survive restarts and replayed batches.

Spark re-runs a micro-batch with the same id and the same rows when a
query restarts after a failure between writing output and committing the
batch. A :class:`BatchFolderStore` writes batch ``b`` to its own folder,
overwriting it, so a replay leaves exactly one copy. A
:class:`TotalsStore` holds absolute running totals (never increments), and
readers take each key's values from its latest batch, so a replay cannot
count twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import DataType, IntegerType, LongType, StringType, StructField, StructType


class BatchFolderStore:
    """One Parquet folder per micro-batch under ``path`` (``batch_id=<b>``)."""

    def __init__(self, path: str, skip_empty: bool = True):
        self.path = path.rstrip("/")
        self.skip_empty = skip_empty

    def write(self, df: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: replace batch ``batch_id``'s folder with ``df``."""
        if self.skip_empty and df.isEmpty():
            return
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """All stored rows with their ``batch_id``; empty before the first batch."""
        return _stored_rows(spark, self.path, StructType([*schema.fields, StructField("batch_id", LongType())]))


class TotalsStore:
    """Absolute running totals, one row per key, in a bounded number of folders.

    Batches take turns in a ring of ``2 * snapshot_every`` folders. Every
    ``snapshot_every`` batches, the totals of all keys are saved as well, in
    whichever of two folders does not hold the latest snapshot. So a batch is
    overwritten only after a complete snapshot has taken in its totals, and
    readers open the latest snapshot and the batches after it only. Totals
    may have any columns but ``store_slot`` and ``batch_id``, which name the folders.
    """

    def __init__(self, path: str, keys: list[str], snapshot_every: int = 50):
        self.path, self.keys, self.snapshot_every = path.rstrip("/"), keys, snapshot_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: store a batch's totals and, when one is due, a snapshot of all totals."""
        self._put(df, "batches", batch_id % (2 * self.snapshot_every), batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            base, totals = self._totals(df.sparkSession, df.schema, batch_id)
            self._put(totals, "snapshots", 1 - base[1] if base else 0, batch_id)

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The latest row of every key; empty before the first batch."""
        return self._totals(spark, schema)[1]

    def _put(self, df: DataFrame, kind: str, slot: int, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("batch_id").parquet(f"{self.path}/{kind}/store_slot={slot}"))

    def _totals(self, spark: SparkSession, schema: StructType, last: int | None = None) -> tuple:
        """The snapshot used, as (batch, slot), and the totals after batch ``last`` (default: the latest stored one).

        Only snapshots older than that batch count: they are complete, as
        the stream went on after them, and no replay is rewriting them.
        """
        full = StructType([StructField(f.name, f.dataType) for f in schema.fields]
                          + [StructField("store_slot", IntegerType()), StructField("batch_id", LongType())])
        rows, saved = (_stored_rows(spark, f"{self.path}/{kind}", full) for kind in ("batches", "snapshots"))
        if last is None:
            last = max((batch for batch, _ in _places(rows)), default=-1)
        base = max((place for place in _places(saved) if place[0] < last), default=None)
        after = F.col("batch_id") > (base[0] if base else -1)
        known = rows.where(after & (F.col("batch_id") <= last))
        if base:
            known = known.unionByName(saved.where((F.col("batch_id") == base[0]) & (F.col("store_slot") == base[1])))
        values = [c for c in schema.names if c not in self.keys]
        latest = known.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
        return base, latest.select(*[F.col(c) if c in self.keys else F.col("latest")[c].alias(c) for c in schema.names])


class CounterStore(TotalsStore):
    """Totals ``(metric, key, value)``: counters of different metrics share the
    store without colliding, because the key is the pair (metric, key)."""

    def __init__(self, path: str, snapshot_every: int = 50):
        super().__init__(path, ["metric", "key"], snapshot_every)

    def current(self, spark: SparkSession, value_type: DataType) -> DataFrame:
        """The latest total of every (metric, key)."""
        return super().current(spark, StructType([
            StructField("metric", StringType()), StructField("key", StringType()), StructField("value", value_type)]))


def _stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows under ``path``; none where nothing was stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.createDataFrame([], schema)


def _places(rows: DataFrame) -> set[tuple[int, int]]:
    """(batch, slot) of the files behind ``rows``, from the files' names alone."""
    found = (re.search(r"/store_slot=([0-9]+)/batch_id=([0-9]+)/[^/]*$", f) for f in rows.inputFiles())
    return {(int(m[2]), int(m[1])) for m in found if m}
