"""Streaming maintenance of feed-derived tables.

Every job reads its sources with ``readStream`` and keeps its result in a
table under an output folder:

* landing jobs append through the Parquet file sink, whose commit log makes
  each micro-batch visible exactly once, even when a batch is retried;
* aggregate jobs keep their running state in Spark's state store (restored
  from the checkpoint after a stop) and write each batch's changed keys to a
  change log. A retried batch replaces its own rows, so it never adds them
  twice; the table is the newest version of every key.

Late rows need no watermark: state is kept per key (one row per state and
bucket, per state and day, ...), so a row arriving after newer rows still
updates its key. State size follows the number of keys, not the number of
readings; for very many keys use the RocksDB state store provider.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from gridcast import schemas
from gridcast.config import WEATHER_COLUMNS
from gridcast.functions import combine_date_seconds, floor_to_slot, ts_literal
from gridcast.operators import routing
from gridcast.sources.change_log import ChangeLog
from gridcast.sources.readers import read_feed_stream


def feed_streams(spark: SparkSession, northern_path: str, western_path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Both demand feeds as one stream: feed, state (as stored), site_time, demand."""
    n = read_feed_stream(spark, northern_path, schemas.NORTHERN_FEED, max_files_per_trigger)
    w = read_feed_stream(spark, western_path, schemas.WESTERN_FEED, max_files_per_trigger)
    return routing.tag_feeds(n, w)


def routed_valid(feeds: DataFrame, series: DataFrame, as_of: dt.datetime,
                 minimum: float = 0.0) -> DataFrame:
    """Valid readings of the forecast states from their own feed (stream-static join)."""
    keys = series.select(
        F.col("state").alias("series_state"),
        routing.feed_of(F.col("region")).alias("series_feed"),
        routing.name_key("state").alias("series_key"),
    )
    v = F.col("demand")
    return (
        feeds.join(keys, (routing.name_key(feeds["state"]) == keys["series_key"])
                   & (feeds["feed"] == keys["series_feed"]))
        .select(F.col("series_state").alias("state"), "site_time", "demand")
        .filter((F.col("site_time") <= ts_literal(as_of)) & v.isNotNull() & ~F.isnan(v)
                & (v >= minimum))
    )


def _maintained(changes: DataFrame, out_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Run a stream of changed rows over everything available, from its checkpoint on; the table that it keeps."""
    log = ChangeLog(changes.sparkSession, os.path.join(out_dir, "table"), schema, keys)
    q = (
        changes.writeStream.outputMode("update")
        .foreachBatch(log.write)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return log.read()


def land_feeds_stream(spark: SparkSession, northern_path: str, western_path: str,
                      out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append both feeds, conformed and partitioned by date, exactly once."""
    rows = feed_streams(spark, northern_path, western_path, max_files_per_trigger).withColumn(
        "date", F.to_date("site_time"))
    table = os.path.join(out_dir, "table")
    q = (
        rows.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .partitionBy("date")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(rows.schema).parquet(table).select("feed", "state", "site_time", "demand", "date")


BUCKETS = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("bucket", T.TimestampNTZType()),
    T.StructField("demand", T.DoubleType()), T.StructField("n_readings", T.LongType()),
])


def bucket_means_stream(valid: DataFrame, out_dir: str, slot_minutes: int = 15) -> DataFrame:
    """Keep per-state bucket means current as readings stream in."""
    agg = valid.groupBy("state", floor_to_slot("site_time", slot_minutes).alias("bucket")).agg(
        F.avg("demand").alias("demand"), F.count(F.lit(1)).alias("n_readings"))
    return _maintained(agg, out_dir, BUCKETS, ["state", "bucket"])


LATEST = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("site_time", T.TimestampNTZType()),
    T.StructField("demand", T.DoubleType()), T.StructField("n_valid", T.LongType()),
])


def latest_reading_stream(valid: DataFrame, out_dir: str) -> DataFrame:
    """Newest valid reading per state and the running count of valid readings."""
    agg = valid.groupBy("state").agg(
        F.max(F.struct("site_time", "demand")).alias("m"), F.count(F.lit(1)).alias("n_valid")
    ).select("state", "m.site_time", "m.demand", "n_valid")
    return _maintained(agg, out_dir, LATEST, ["state"])


DAYS = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("n_buckets", T.LongType()), T.StructField("complete", T.BooleanType()),
    T.StructField("n_readings", T.LongType()),
])


#: Slots of the day that one long value marks.
SLOTS_A_WORD = 48


def daily_completeness_stream(valid: DataFrame, out_dir: str, slot_minutes: int = 15) -> DataFrame:
    """Distinct buckets and readings per state and day.

    The running state of a day is a bit for each occupied slot and a reading
    count. Both are combined before the shuffle, so a state with very many
    readings sends few rows.
    """
    per_day = 1440 // slot_minutes
    rows = valid.select(
        "state", F.to_date("site_time").alias("date"),
        ((F.hour("site_time") * 60 + F.minute("site_time")) / slot_minutes).cast("int").alias("slot"),
    )
    word = lambda k: F.bit_or(F.expr(
        f"if(slot div {SLOTS_A_WORD} = {k}, shiftleft(1L, slot % {SLOTS_A_WORD}), 0L)"))
    words = range(-(-per_day // SLOTS_A_WORD))
    days = rows.groupBy("state", "date").agg(
        *[word(k).alias(f"slots_{k}") for k in words], F.count(F.lit(1)).alias("n_readings"))
    n_buckets = sum((F.bit_count(f"slots_{k}") for k in words), F.lit(0)).cast("long")
    out = days.select("state", "date", n_buckets.alias("n_buckets"), (n_buckets == per_day).alias("complete"), "n_readings")
    return _maintained(out, out_dir, DAYS, ["state", "date"])


DAY_GAPS = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
    T.StructField("gap_starts", T.ArrayType(T.LongType())), T.StructField("gap_ends", T.ArrayType(T.LongType())),
])
SECOND, DAY = 1_000_000, 86_400_000_000


def _at(date: Column, micros: Column) -> Column:
    """A date's time that lies some microseconds after its midnight."""
    return F.timestamp_add("MICROSECOND", (micros % SECOND).cast("int"), combine_date_seconds(date, (micros / SECOND).cast("int")))


def outage_gaps(days: DataFrame, limit_minutes: float) -> DataFrame:
    """Gaps within days, and those from a day's last reading to the first one of the next day with any."""
    before = lambda c: F.lag(c).over(Window.partitionBy("state").orderBy("date"))
    inner = days.select("state", F.col("date").alias("from"), F.col("date").alias("to"),
                        F.explode(F.arrays_zip("gap_starts", "gap_ends")).alias("gap")).select(
        "state", "from", "to", F.col("gap.gap_starts").alias("start"), F.col("gap.gap_ends").alias("end"))
    across = days.select("state", before("date").alias("from"), F.col("date").alias("to"),
                         before("last").alias("start"), F.col("first").alias("end")).filter("from is not null")
    minutes = (F.datediff("to", "from").cast("long") * DAY + F.col("end") - F.col("start")) / (60 * SECOND)
    return inner.unionByName(across).select(
        "state", _at(F.col("from"), F.col("start")).alias("gap_start"), _at(F.col("to"), F.col("end")).alias("gap_end"),
        minutes.alias("gap_minutes")).filter(F.col("gap_minutes") > limit_minutes)


def outage_alerts_stream(valid: DataFrame, out_dir: str, limit_minutes: float = 60.0,
                         slot_minutes: int = 15) -> DataFrame:
    """Gaps without valid readings longer than the limit, emitted and retracted per batch.

    The running state of a day is the first and last reading of each occupied
    slot, in order. A late reading changes its own day only: it splits or removes
    a gap there, and the day's row replaces the one before. Gaps across midnight
    follow from the first and last reading of the days.
    """
    if slot_minutes > limit_minutes:
        raise ValueError("slot width must not exceed the gap limit")
    slot, limit = slot_minutes * 60 * SECOND, limit_minutes * 60 * SECOND

    def update(key, batches, state):
        before = np.array(state.get[0] if state.exists else [], np.int64)
        times = before
        for pdf in batches:
            times = np.unique(np.concatenate([times, pdf["micros"].to_numpy(np.int64)]))
            slots = times // slot
            edge = np.append(True, slots[1:] != slots[:-1])
            times = times[edge | np.append(edge[1:], True)]
        if np.array_equal(times, before):
            return
        state.update((times.tolist(),))
        gaps = np.flatnonzero(np.diff(times) > limit)
        yield pd.DataFrame({
            "state": [key[0]], "date": [key[1]], "first": [times[0]], "last": [times[-1]],
            "gap_starts": [times[gaps].tolist()], "gap_ends": [times[gaps + 1].tolist()],
        })

    seconds = F.hour("site_time") * 3600 + F.minute("site_time") * 60
    micros = seconds.cast("long") * SECOND + (F.expr("extract(second from site_time)") * SECOND).cast("long")
    days = valid.select("state", F.to_date("site_time").alias("date"), micros.alias("micros")).groupBy(
        "state", "date").applyInPandasWithState(update, DAY_GAPS, "times array<long>", "update", GroupStateTimeout.NoTimeout)
    return outage_gaps(_maintained(days, out_dir, DAY_GAPS, ["state", "date"]), limit_minutes)


WEATHER_RECORD = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("city", T.StringType()),
     T.StructField("date", T.DateType()), T.StructField("time", T.IntegerType()),
     T.StructField("instant", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in WEATHER_COLUMNS]
    + [T.StructField("n_reports", T.LongType())]
)


def weather_upsert_stream(spark: SparkSession, observed_path: str, out_dir: str) -> DataFrame:
    """One record per provider, city and instant, merged as reports stream in."""
    rows = read_feed_stream(spark, observed_path, schemas.WEATHER)
    agg = rows.groupBy("source", "city", "date", "time").agg(
        *[F.avg(c).alias(c) for c in WEATHER_COLUMNS], F.count(F.lit(1)).alias("n_reports")
    ).select("source", "city", "date", "time", combine_date_seconds("date", "time").alias("instant"),
             *WEATHER_COLUMNS, "n_reports")
    return _maintained(agg, out_dir, WEATHER_RECORD, ["source", "city", "date", "time"])


RUN_ERRORS = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("createTS", T.TimestampNTZType()),
    T.StructField("sum_ae", T.DoubleType()), T.StructField("n_ae", T.LongType()),
    T.StructField("sum_ape", T.DoubleType()), T.StructField("n_ape", T.LongType()),
    T.StructField("n_rows", T.LongType()),
])


def forecast_accuracy_stream(spark: SparkSession, stored_path: str, out_dir: str) -> DataFrame:
    """Running backtest accuracy per state as forecast rows are appended.

    The stream keeps error sums per state and run; the per-state figures add
    those partial sums, so the number of runs needs no distinct count in the
    stream.
    """
    rows = read_feed_stream(spark, stored_path, schemas.FORECASTS).filter(F.col("type") == "tested")
    agg = rows.groupBy("state", "createTS").agg(
        F.sum("AE").alias("sum_ae"), F.count("AE").alias("n_ae"),
        F.sum("APE").alias("sum_ape"), F.count("APE").alias("n_ape"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    runs = _maintained(agg, out_dir, RUN_ERRORS, ["state", "createTS"])
    return runs.groupBy("state").agg(
        (F.sum("sum_ae") / F.sum("n_ae")).alias("MAE"),
        (F.sum("sum_ape") / F.sum("n_ape")).alias("MAPE"),
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_runs"),
        F.max("createTS").alias("last_run"),
    )
