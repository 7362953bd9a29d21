"""Sinks that keep the results of a stream's micro-batches as Parquet, each counted once.

:class:`KeyedSnapshotSink` is for aggregates in update mode.  Each micro-batch of an update-mode aggregation carries the new absolute values of the
keys it changed.  :class:`KeyedSnapshotSink` appends those rows, tagged with the batch
id, into ``<root>/batch_id=<n>``.  A micro-batch replayed after a restart carries the same
rows again and adds them beside the first attempt's; nothing is deleted, and since reading
the sink takes one row per key from its newest batch, nothing is counted twice.

:class:`MicroBatchSink` is for work that looks something up in stored tables: it computes a
result from each micro-batch alone, and readers combine the results.
"""

from __future__ import annotations

import os
import uuid
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyedSnapshotSink:
    """``foreachBatch`` target keeping the latest row per key of a streaming aggregate."""

    def __init__(self, root: str, keys: Sequence[str], schema: T.StructType):
        self.root = root
        self.keys = list(keys)
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(self.root, f"batch_id={batch_id}")
        batch.select([f.name for f in self.schema.fields]).write.mode("append").parquet(path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current value of every key: the row from the newest batch holding it."""
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            rows = spark.read.schema(full).parquet(self.root)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], self.schema)
            raise
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
        ) if values else rows.select(*self.keys).distinct()
        return latest.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in values]) if values else latest


class MicroBatchSink:
    """``foreachBatch`` target storing ``compute`` of each micro-batch, for readers to combine.

    A micro-batch replayed after a restart is stored again as another attempt; reading takes
    one attempt of each.
    """

    def __init__(self, root: str, compute: Callable[[DataFrame], DataFrame], schema: T.StructType):
        self.root = root
        self.compute = compute
        self.schema = schema

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(self.root, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}")
        batch.persist()
        try:
            self.compute(batch).select(self.schema.names).write.parquet(path)
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored rows of all micro-batches; a key may have one row in each."""
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])
        rows = spark.read.schema(full).parquet(self.root)
        chosen = rows.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        return rows.join(chosen, ["batch_id", "attempt"], "left_semi").select(self.schema.names)
