"""A keyed table kept as a log of changes, with snapshots that bound what readers read.

Every batch of a stream writes its changed rows into a folder of its own, so a
retried batch replaces itself. The batches are dealt into epochs. The first batch
of an epoch stores the whole table as a snapshot before it writes its own rows.
Readers then need that snapshot and the batches of one epoch, however long the
stream has been running.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.sources.sinks import read_written, write_batch

_BATCH = T.StructField("batch_id", T.LongType())
_CURRENT = T.StructType([T.StructField("epoch", T.LongType())])


class ChangeLog:
    """Rows by key, in the version of the newest batch that wrote them.

    One stream writes a log, and any number of readers may read it meanwhile. A
    snapshot counts once a single small file names it, which appears whole or not
    at all. A job that stops before that leaves the last snapshot in force, and
    the repeated batch makes the new one again. Older folders stay for readers
    that are still at work.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], batches: int = 32):
        self.spark, self.root, self.schema, self.keys, self.batches = spark, root, schema, list(keys), batches

    def _epoch(self) -> int:
        """The epoch of the newest snapshot; 0 goes without one."""
        named = read_written(self.spark, os.path.join(self.root, "current"), _CURRENT)
        return 0 if named is None else named.agg(F.max("epoch")).first()[0] or 0

    def _folder(self, kind: str, epoch: int) -> str:
        return os.path.join(self.root, kind, f"epoch={epoch}")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's changed rows; every key stands in it once."""
        epoch = batch_id // self.batches
        if batch_id % self.batches == 0 and epoch > self._epoch():
            self.read().write.mode("overwrite").parquet(self._folder("snapshots", epoch))
            self.spark.range(1).select(F.lit(epoch).cast("long").alias("epoch")).coalesce(1).write.mode("append").parquet(
                os.path.join(self.root, "current"))
        write_batch(batch, self._folder("changes", epoch), batch_id)

    def read(self) -> DataFrame:
        """The table as of the newest finished batch."""
        epoch = self._epoch()
        # A stream without a batch at an epoch's start goes on without a snapshot, so later epochs are read too.
        versions = [self.spark.createDataFrame([], T.StructType([*self.schema.fields, _BATCH]))]
        if epoch:
            versions.append(self.spark.read.schema(self.schema).parquet(self._folder("snapshots", epoch)).withColumn(
                "batch_id", F.lit(-1).cast("long")))
        while (changes := read_written(self.spark, self._folder("changes", epoch),
                                       T.StructType([*self.schema.fields, _BATCH]))) is not None:
            versions.append(changes)
            epoch += 1
        log = versions[0]
        for part in versions[1:]:
            log = log.unionByName(part)
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
        return newest.select(*[F.col(c if c in self.keys else f"newest.{c}").alias(c) for c in self.schema.fieldNames()])
