"""A stored clean demand table that new readings update.

Beside the clean series, the sum and number of readings of every quarter hour are
stored. An update adds the new readings to these and cleans only the states that
they touch; the feeds' history is never read again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions import date_literal, floor_to_slot
from gridcast.plans import landing
from gridcast.plans.demand import DemandPlan
from gridcast.sources.sinks import cut_lineage, read_upsert_log, read_written, write_batch

SUMS = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("bucket", T.TimestampNTZType()),
    T.StructField("total", T.DoubleType()), T.StructField("n", T.LongType()),
])
SUM_KEYS = ["state", "bucket"]


@dataclass
class SummedDemand(DemandPlan):
    """Demand cleaning that starts from stored sums instead of readings."""

    sums: DataFrame | None = None

    @cached_property
    def buckets(self) -> DataFrame:
        return self.sums.select(*SUM_KEYS, (F.col("total") / F.col("n")).alias("demand"), F.col("n").alias("n_readings"))


def stored_sums(spark: SparkSession, path: str, new: DataFrame, version: int) -> DataFrame:
    """Sums stored before ``version`` for the quarter hours in ``new``: these are few, so the rest isn't shuffled."""
    return read_upsert_log(spark, path, SUMS, SUM_KEYS, before=version, among=new.select("bucket").distinct())


def _add_readings(spark: SparkSession, path: str, readings: DataFrame, slot_minutes: int, version: int) -> DataFrame:
    """Store the sums of all quarter hours with new readings; returns the states that have such."""
    new = readings.groupBy("state", floor_to_slot("site_time", slot_minutes).alias("bucket")).agg(
        F.sum("demand").alias("total"), F.count(F.lit(1)).alias("n"))
    if read_written(spark, path, SUMS) is not None:
        new = cut_lineage(new)
        old = stored_sums(spark, path, new, version).select(
            *SUM_KEYS, F.col("total").alias("old_total"), F.col("n").alias("old_n"))
        new = new.join(old, SUM_KEYS, "left").select(
            *SUM_KEYS, (F.col("total") + F.coalesce("old_total", F.lit(0.0))).alias("total"),
            (F.col("n") + F.coalesce("old_n", F.lit(0))).alias("n"))
    write_batch(new, path, version)
    return spark.read.schema(SUMS).parquet(os.path.join(path, f"batch_id={version}")).select("state").distinct()


def _later_days(stored: DataFrame, last_days: DataFrame, plan: DemandPlan) -> DataFrame:
    """New days of series without new readings: each slot keeps the value of the last stored day."""
    last = last_days.agg(F.max("date")).first()[0]
    if last is None or last >= plan.cfg.today:
        return stored.limit(0)
    rows = stored.filter(F.col("datetime") >= F.lit(last).cast("timestamp_ntz"))
    days = F.sequence(F.lit(1), F.date_diff(date_literal(plan.cfg.today), "date"))
    return rows.withColumn("days", F.explode(days)).withColumns({
        "datetime": F.timestamp_add("DAY", F.col("days"), F.col("datetime")),
        "date": F.date_add("date", F.col("days")), "imputed": F.lit(True)}).drop("days")


def update_clean_demand(plan: DemandPlan, readings: DataFrame, path: str) -> DataFrame:
    """Bring the clean demand table under ``path`` to the plan's as-of time; returns the table.

    ``readings`` holds the valid routed readings that came in since the last
    update, late ones for earlier days included; for the first one, all of them.
    The table then equals ``plan.clean``. States that left the registry's selection are
    removed. An update that stopped can be run again with the same readings; it
    must be later than those before it.
    """
    spark, version = readings.sparkSession, landing.version_of(plan.cfg.as_of)
    sums_path, clean_path = os.path.join(path, "sums"), os.path.join(path, "clean")
    touched = _add_readings(spark, sums_path, readings, plan.cfg.slot_minutes, version)
    sums = read_upsert_log(spark, sums_path, SUMS, SUM_KEYS)
    chosen = plan.series.select("state")
    again = SummedDemand(plan.inputs, plan.cfg, materialize=True, sums=sums.join(
        touched.join(chosen, "state", "left_semi"), "state", "left_semi"))
    if read_written(spark, clean_path, landing.CLEAN) is None:
        landing.merge_clean(spark, clean_path, again.clean, version, first=True)
        return landing.read_clean_table(spark, clean_path)
    stored = landing.read_clean_table(spark, clean_path, before=version)
    last_days = cut_lineage(stored.groupBy("state").agg(F.max("date").alias("date")))
    gone = last_days.select("state").join(chosen, "state", "left_anti")
    changed = touched.unionByName(gone).distinct()
    later = _later_days(stored, last_days, plan).join(changed, "state", "left_anti")
    landing.merge_clean(spark, clean_path, again.clean.unionByName(later), version, states=changed)
    return landing.read_clean_table(spark, clean_path)
