"""Cleaning of demand readings: validity, bucketing, outlier trimming, complete days."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import floor_to_slot, slot_of, ts_literal


def valid_readings(
    readings: DataFrame, as_of: dt.datetime, minimum: float = 0.0, value: str = "demand"
) -> DataFrame:
    """Keep rows known at ``as_of`` whose value is present, a number and >= minimum."""
    v = F.col(value)
    return readings.filter(
        (F.col("site_time") <= ts_literal(as_of))
        & v.isNotNull()
        & ~F.isnan(v)
        & (v >= F.lit(minimum))
    )


def with_time_slots(readings: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Add the reading's bucket, its date, time of day and one-based slot."""
    bucket = floor_to_slot("site_time", slot_minutes)
    return (
        readings.withColumn("bucket", bucket)
        .withColumn("date", F.to_date("bucket"))
        .withColumn("time", F.date_format("bucket", "HH:mm:ss"))
        .withColumn("tb", slot_of("bucket", slot_minutes))
    )


def bucket_mean(
    valid: DataFrame, keys=("state",), slot_minutes: int = 15, value: str = "demand"
) -> DataFrame:
    """Unweighted mean of each key's readings per slot bucket; copies count.

    Partial aggregation runs before the shuffle, so a series with most of the
    readings is reduced to one row per bucket on the map side.
    """
    return (
        valid.groupBy(*keys, floor_to_slot("site_time", slot_minutes).alias("bucket"))
        .agg(F.avg(value).alias(value), F.count(F.lit(1)).alias("n_readings"))
    )


def series_quantiles(
    buckets: DataFrame, keys=("state",), lo: float = 0.0001, hi: float = 0.9999,
    value: str = "demand",
) -> DataFrame:
    """Exact quantiles of each series' bucket values, linearly interpolated.

    A series holds at most one value per bucket, so the exact aggregate holds a
    bounded number of values per key however many raw readings it had.
    """
    q = F.percentile(value, [lo, hi])
    return buckets.groupBy(*keys).agg(
        q.alias("q"), F.count(F.lit(1)).alias("n_buckets")
    ).select(*keys, F.col("q")[0].alias("q_lo"), F.col("q")[1].alias("q_hi"), "n_buckets")


def quantile(values: np.ndarray, p: float) -> float:
    """Exact quantile of sorted values, the same number as Spark's ``percentile``."""
    position = (len(values) - 1) * p
    below, above = math.floor(position), math.ceil(position)
    if values[below] == values[above]:
        return float(values[below])
    return float((above - position) * values[below] + (position - below) * values[above])


def quantiles_as_of(buckets: DataFrame, days, last_slot: int, slot_minutes: int = 15,
                    lo: float = 0.0001, hi: float = 0.9999) -> DataFrame:
    """Exact quantiles of every series' bucket values as each of several days knew them.

    A day knows all buckets before its slot ``last_slot``, with their ``demand``,
    and that slot's own bucket with its ``early`` value, if there is one. Values are
    sorted once for each series; a day's quantiles are then found by counting
    along that order. Same numbers as ``series_quantiles`` of what the day knew.
    """
    def quantiles(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("demand", kind="stable")
        times, values, out = rows["bucket"].to_numpy(), rows["demand"].to_numpy(), []
        early = rows["early"].to_numpy()
        for day in days:
            last = np.datetime64(day) + np.timedelta64((last_slot - 1) * slot_minutes, "m")
            known = values[times < last]
            for value in early[(times == last) & ~np.isnan(early)]:
                known = np.insert(known, np.searchsorted(known, value), value)
            if len(known):
                out.append((rows["state"].iloc[0], day, quantile(known, lo), quantile(known, hi)))
        return pd.DataFrame(out, columns=["state", "run_date", "q_lo", "q_hi"])

    return buckets.select("state", "bucket", "demand", "early").groupBy("state").applyInPandas(
        quantiles, "state string, run_date date, q_lo double, q_hi double")


def approx_series_quantiles(
    buckets: DataFrame, keys=("state",), lo: float = 0.0001, hi: float = 0.9999,
    value: str = "demand", accuracy: int = 100_000,
) -> DataFrame:
    """Quantiles from a mergeable sketch, for series too large for the exact sort.

    With ``accuracy`` 100000 the rank error is at most 1e-5 of the series
    length, well inside 0.001. The sketch returns observed values, so the
    result lies between the exact quantiles at p - 0.001 and p + 0.001.
    """
    q = F.percentile_approx(value, [lo, hi], accuracy)
    return buckets.groupBy(*keys).agg(
        q.alias("q"), F.count(F.lit(1)).alias("n_buckets")
    ).select(*keys, F.col("q")[0].alias("q_lo"), F.col("q")[1].alias("q_hi"), "n_buckets")


def quantile_trim(
    buckets: DataFrame, quantiles: DataFrame, keys=("state",), value: str = "demand"
) -> DataFrame:
    """Keep bucket values strictly between their series' low and high quantiles."""
    q = quantiles.select(*keys, "q_lo", "q_hi")
    return (
        buckets.join(q, list(keys))
        .filter((F.col(value) > F.col("q_lo")) & (F.col(value) < F.col("q_hi")))
        .select(*buckets.columns)
    )


def trim_to_quantiles(
    buckets: DataFrame, keys=("state",), lo: float = 0.0001, hi: float = 0.9999,
    value: str = "demand", accuracy: int | None = None,
) -> DataFrame:
    """Keep bucket values strictly between their series' quantiles, in one pass.

    Same rows as ``quantile_trim(buckets, series_quantiles(buckets))``, but the
    quantiles are a window aggregate over each series' buckets: the buckets,
    and the raw readings under them, are computed once instead of once for the
    quantiles and again for the rows they trim. Each window partition holds
    one series' bucket means (one row per slot), never its raw readings.
    With ``accuracy`` set the quantiles come from the mergeable sketch of
    ``approx_series_quantiles``.
    """
    if accuracy is None:
        q = F.percentile(value, [lo, hi])
    else:
        q = F.percentile_approx(value, [lo, hi], accuracy)
    v = F.col(value)
    # Tasks of whole series that aren't merged, so that their sorts don't spill.
    parts = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        buckets.repartition(parts, *keys).withColumn("__q", q.over(Window.partitionBy(*keys)))
        .filter((v > F.col("__q")[0]) & (v < F.col("__q")[1]))
        .select(*buckets.columns)
    )


def series_bounds(trimmed: DataFrame, keys=("state",)) -> DataFrame:
    """First and last bucket and date, and bucket count, per series."""
    return trimmed.groupBy(*keys).agg(
        F.min("bucket").alias("first_bucket"),
        F.max("bucket").alias("last_bucket"),
        F.count(F.lit(1)).alias("n_buckets"),
    ).select(
        *keys, "first_bucket", "last_bucket",
        F.to_date("first_bucket").alias("first_date"),
        F.to_date("last_bucket").alias("last_date"),
        "n_buckets",
    )


def daily_completeness(trimmed: DataFrame, keys=("state",), slot_minutes: int = 15) -> DataFrame:
    """Buckets per series and date, and whether every slot of the day is present."""
    per_day = 1440 // slot_minutes
    tb = slot_of("bucket", slot_minutes)
    return (
        trimmed.groupBy(*keys, F.to_date("bucket").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("n_slots"),
            F.min(tb).alias("first_slot"),
            F.max(tb).alias("last_slot"),
        )
        .select(
            *keys, "date", "n_slots", (F.col("n_slots") == per_day).alias("complete"),
            "first_slot", "last_slot",
        )
    )


def first_complete_day(trimmed: DataFrame, keys=("state",), slot_minutes: int = 15) -> DataFrame:
    """Earliest date holding every slot bucket, per series; series without one drop out."""
    per_day = 1440 // slot_minutes
    days = (
        trimmed.groupBy(*keys, F.to_date("bucket").alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") == per_day)
    )
    return days.groupBy(*keys).agg(
        F.min("date").alias("d0"), F.count(F.lit(1)).alias("n_complete_days")
    )
