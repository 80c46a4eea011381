"""Writers: run-partitioned tables with idempotent reruns, lineage cuts, upsert logs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_FORMAT = "yyyyMMdd'T'HHmmss"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder),
    which the deployment sets. Only a local-mode session, whose executors all
    run in this process, gets a fresh folder of its own when none is set; on
    a cluster a missing setting is an error, never a machine-local folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridcast-"))
        path = sc.getCheckpointDir()
    return path


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's tables under the shared folder."""
    return os.path.join(shared_dir(spark), "gridcast", name, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Later stages, and retries after a lost executor, start from this table
    instead of the raw inputs. Unlike an RDD checkpoint, the table carries
    file-size statistics, so the planner can still tell a small result (which
    it may broadcast) from a large one.
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "gridcast", "stage", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_id(create_ts) -> F.Column:
    return F.date_format(create_ts, RUN_FORMAT)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table stored at ``path``, or None before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_run_partitions(df: DataFrame, path: str, run_col: str = "createTS", key: str = "state") -> None:
    """Write rows into ``path`` partitioned by run stamp, replacing these states of these runs.

    Dynamic partition overwrite touches only the runs present in ``df``. Other
    states of such a run are carried over, so a rerun for some states keeps the
    rest, and writing the same rows again never duplicates them.
    """
    rows = df.withColumn("run", run_id(F.col(run_col)))
    stored = read_written(df.sparkSession, path, rows.schema)
    if stored is not None:
        new = rows.select(F.col("run").alias("new_run"), F.col(key).alias("new_key")).distinct()
        same_run = F.col("run").eqNullSafe(F.col("new_run"))
        others = stored.join(new.select("new_run").distinct(), same_run, "left_semi").join(
            new, same_run & F.col(key).eqNullSafe(F.col("new_key")), "left_anti")
        # A table can't be read while it is overwritten.
        rows = cut_lineage(rows.unionByName(others))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run")
        .parquet(path)
    )


def read_run_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("run", T.StringType())])
    return spark.read.schema(full).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols) -> None:
    """Replace the partitions present in ``df``; a rerun gives the same table."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


# Upsert logs for streaming aggregates. Each micro-batch writes its changed rows
# into its own batch partition, overwriting that partition if the batch is
# retried, so a retry never duplicates rows. The table is the newest version of
# each key across batches.


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    # The batch's own folder is replaced even if the batch has no rows this time.
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_upsert_log(spark: SparkSession, path: str, schema: T.StructType, keys,
                    before: int | None = None, among: DataFrame | None = None) -> DataFrame:
    """Latest version of every key in an upsert log, or the latest one before batch ``before``.

    With ``among``, a small table of some key columns, only keys found there are read.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(full).parquet(path)
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    if among is not None:
        log = log.join(F.broadcast(among), among.columns, "left_semi")
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (
        log.withColumn("__rn", F.row_number().over(w))
        .filter(F.col("__rn") == 1)
        .drop("__rn", "batch_id")
    )
