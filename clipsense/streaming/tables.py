"""Replay-safe outputs for ``foreachBatch``: keyed tables and per-batch logs.

Spark's Parquet file sink is exactly-once but append-only. Keyed serving
tables (upserts) and revision feeds of update-mode aggregates are written from
``foreachBatch`` instead, where a micro-batch may run again after a failure. A
log writes each batch into its own new folder; a table lets Spark overwrite the
partitions that a batch changes. Both tell which batches they already hold, so a
replay changes nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipsense.session import saved
from clipsense.sources import fs


def _prefix(batch_id: int) -> str:
    return f"b{batch_id:012d}-"


class BatchFolders:
    """Committed per-batch folders under one root."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def committed(self) -> list[tuple[int, str]]:
        out = {}
        for name in fs.names_holding(self.spark, self.path, "b*-*", "_SUCCESS"):
            out.setdefault(int(name[1:name.index("-")]), f"{self.path}/{name}")
        return sorted(out.items())

    def has(self, batch_id: int) -> bool:
        return bool(fs.names_holding(self.spark, self.path, f"{_prefix(batch_id)}*", "_SUCCESS"))

    def new_folder(self, batch_id: int) -> str:
        return f"{self.path}/{_prefix(batch_id)}{uuid.uuid4().hex[:8]}"


class BatchLog(BatchFolders):
    """An append-only log with one folder per micro-batch."""

    def append(self, df: DataFrame, batch_id: int) -> bool:
        if self.has(batch_id):
            return False
        df.write.parquet(self.new_folder(batch_id))
        return True

    def read(self, schema: T.StructType | str | None = None) -> DataFrame:
        folders = [p for _, p in self.committed()]
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"no committed batches under {self.path}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*folders)


class KeyedTable:
    """A keyed table as Parquet partitioned by a hash of the key, kept current by partition overwrites.

    A merge reads the partitions that its changes touch, saves their new rows and
    lets Spark overwrite just those partitions. A finished micro-batch leaves a mark
    and is skipped when replayed. After a failure in the middle of an overwrite,
    the replay leaves out the partitions whose rows already tell its batch.

    Only folders made by this object are overwritten. A table left by an earlier
    run is copied into a new folder by the first merge and stays as it was.
    ``buckets`` is the number of partitions, by default the session's number of
    shuffle partitions; size it so that one partition is a comfortable task.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str] | None = None, buckets: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.own: str | None = None

    def _folder(self) -> str | None:
        """The newest complete folder of the table. Names start with the time they were made at."""
        names = fs.names_holding(self.spark, self.path, "run-*", "_SUCCESS")
        return f"{self.path}/{names[-1]}" if names else None

    def _with_bucket(self, rows: DataFrame, folder: str | None) -> DataFrame:
        count = int(folder.rpartition("-")[2]) if folder else self.buckets
        return rows.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(count)).cast("int"))

    def _touched(self, changes: DataFrame, folder: str | None) -> list[int]:
        return [r[0] for r in self._with_bucket(changes, folder).select("_bucket").distinct().collect()]

    def current(self) -> DataFrame | None:
        folder = self._folder()
        return self.spark.read.parquet(folder).drop("_bucket", "_batch") if folder else None

    def rows_for(self, changes: DataFrame) -> DataFrame | None:
        """Current rows of the partitions that ``changes`` touch (None before first use)."""
        folder = self._folder()
        if folder is None:
            return None
        return self.spark.read.parquet(folder).where(F.col("_bucket").isin(self._touched(changes, folder))).drop("_bucket", "_batch")

    def merge(self, batch_id: int, changes: DataFrame,
              fn: Callable[[DataFrame, DataFrame | None], DataFrame]) -> bool:
        """Apply ``fn(changes, current rows of the touched partitions)`` as micro-batch ``batch_id``."""
        mark = f"{self.path}/_merged/{batch_id:012d}"
        if fs.exists(self.spark, mark):
            return False
        folder = self._folder()
        stored, new, before = None, changes, None
        if folder:
            stored = self.spark.read.parquet(folder)
            have = [r[0] for r in stored.where(F.col("_batch") >= batch_id).select("_bucket").distinct().collect()]
            touched = [b for b in self._touched(changes, folder) if b not in have]
            if not touched:
                fs.write_text(self.spark, mark, "")
                return False
            new = self._with_bucket(changes, folder).where(F.col("_bucket").isin(touched)).drop("_bucket")
            before = stored.where(F.col("_bucket").isin(touched)).drop("_bucket", "_batch")
        rows = self._with_bucket(saved(fn(new, before)), folder).withColumn("_batch", F.lit(batch_id).cast("long"))
        if folder is None or folder != self.own:
            count = folder.rpartition("-")[2] if folder else self.buckets
            self.own = f"{self.path}/run-{time.time_ns():020d}-{count}"
            # A partition without rows keeps the columns of an empty table.
            rows.limit(0).drop("_bucket").write.parquet(f"{self.own}/_bucket=-1")
            if stored is not None:
                rows = rows.unionByName(stored.where(~F.col("_bucket").isin([-1, *touched])))
            writer = rows.repartition(int(count), "_bucket").write.mode("append")
        else:
            writer = (rows.repartition(len(touched), "_bucket").write.mode("overwrite")
                      .option("partitionOverwriteMode", "dynamic"))
        writer.partitionBy("_bucket").parquet(self.own)
        fs.write_text(self.spark, mark, "")
        return True

    def read(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"table {self.path} has no committed version")
        return cur
