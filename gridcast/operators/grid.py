"""Regular time grids: spines, regularization and exact-instant alignment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import date_literal, slot_of, time_of


def calendar_columns(df: DataFrame, ts: str = "datetime", slot_minutes: int = 15,
                     with_time: bool = True) -> DataFrame:
    """Add date, time of day (optional) and one-based slot of a grid timestamp."""
    df = df.withColumn("date", F.to_date(ts))
    if with_time:
        df = df.withColumn("time", time_of(ts))
    return df.withColumn("tb", slot_of(ts, slot_minutes))


def _explode_grid(start, end, slot_minutes: int) -> F.Column:
    step = F.expr(f"INTERVAL {slot_minutes} MINUTES")
    return F.explode(F.sequence(start, end, step))


def time_spine(
    starts: DataFrame,
    end_date: dt.date,
    keys=("state",),
    start_col: str = "d0",
    slot_minutes: int = 15,
    with_time: bool = True,
) -> DataFrame:
    """Every slot from each key's start date 00:00 through ``end_date``'s last slot.

    Keys whose start is after the end have no rows. Each key's grid is generated
    from its own row; these are dealt out first, so the work spreads with the number of series.
    """
    last = F.timestamp_add(
        "MINUTE", F.lit(1440 - slot_minutes), date_literal(end_date).cast("timestamp_ntz")
    )
    first = F.col(start_col).cast("timestamp_ntz")
    grid = starts.filter(F.col(start_col) <= date_literal(end_date)).repartition(*keys).select(
        *keys, _explode_grid(first, last, slot_minutes).alias("datetime")
    )
    return calendar_columns(grid, "datetime", slot_minutes, with_time)


def regularize(
    buckets: DataFrame, keys=("state",), slot_minutes: int = 15, value: str = "demand"
) -> DataFrame:
    """Each key's buckets on a regular grid from its first to its last bucket.

    Missing buckets become rows with a NULL value.
    """
    bounds = buckets.groupBy(*keys).agg(F.min("bucket").alias("b0"), F.max("bucket").alias("b1"))
    grid = bounds.select(*keys, _explode_grid(F.col("b0"), F.col("b1"), slot_minutes).alias("datetime"))
    vals = buckets.select(*keys, F.col("bucket").alias("datetime"), value)
    out = grid.join(vals, [*keys, "datetime"], "left")
    return calendar_columns(out, "datetime", slot_minutes, with_time=False).select(
        *keys, "datetime", "date", "tb", value
    )


def stacked(spine: DataFrame, rows: DataFrame, measures, keys=("state",), ts: str = "instant") -> DataFrame:
    """Grid rows, marked by ``__grid``, and rows with measures, dealt out by key alone."""
    values = rows.dropna(subset=list(keys)).select(*keys, F.col(ts).alias("datetime"), *measures)
    parts = int(spine.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spine.withColumn("__grid", F.lit(True)).unionByName(values, allowMissingColumns=True).repartition(parts, *keys)


def align_to_grid(
    spine: DataFrame, rows: DataFrame, measures, keys=("state",), ts: str = "instant"
) -> DataFrame:
    """Mean of each measure's non-NULL values at exactly each grid instant.

    Rows between grid instants are lost; several rows at one instant count once
    each in the mean. The result has one row per spine row.

    Grid and rows are stacked, dealt out by key alone and met by grouping. A join
    would deal them out by key and time, and what follows works on whole series.
    They go to ``spark.sql.shuffle.partitions`` tasks, which aren't merged: packed series are small
    but grow many times over when sorted, so merged tasks would spill.
    """
    others = [c for c in spine.columns if c not in (*keys, "datetime")]
    return stacked(spine, rows, measures, keys, ts).groupBy(*keys, "datetime").agg(
        F.max("__grid").alias("__grid"), *[F.max(c).alias(c) for c in others], *[F.avg(m).alias(m) for m in measures]
    ).filter("__grid").drop("__grid")
