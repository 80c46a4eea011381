"""Data-quality audits of the registry, the demand feeds and the weather tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import WEATHER_COLUMNS
from gridcast.functions import combine_date_seconds, ts_literal, wall_seconds
from gridcast.operators import routing


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Registry states with several rows or a missing region."""
    distinct_rows = registry.distinct().groupBy("state").agg(F.count(F.lit(1)).alias("n_distinct"))
    agg = registry.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("region")).alias("regions"),
        F.max(F.col("region").isNull().cast("int")).alias("null_region"),
    )
    return (
        agg.join(distinct_rows, "state")
        .filter((F.col("n_rows") > 1) | (F.col("null_region") == 1))
        .select(
            "state", "n_rows", "regions", (F.col("null_region") == 1).alias("has_null_region"),
            (F.col("n_rows") - F.col("n_distinct")).alias("n_copies"),
        )
    )


def classified_feeds(registry, series, northern, western, as_of: dt.datetime) -> DataFrame:
    """Every feed row with its registry match, routing status and reject reason."""
    feeds = routing.tag_feeds(northern, western)
    rows = routing.feed_status(registry, series, feeds)
    v = F.col("demand")
    reason = (
        F.when(F.col("status") != "routed", F.col("status"))
        .when(F.col("site_time") > ts_literal(as_of), "future")
        .when(v.isNull() | F.isnan(v), "missing")
        .when(v < 0, "negative")
    )
    return rows.withColumn("reason", reason)


def feed_quarantine(classified: DataFrame) -> DataFrame:
    """Rejected feed rows with the first reason that applies."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "feed", "state", "site_time", F.col("demand").alias("value"), "reason"
    )


def feed_routing_audit(classified: DataFrame) -> DataFrame:
    """Per feed and stored state spelling: its match, status, row count and time span."""
    return classified.groupBy("feed", "state").agg(
        F.min("registry_state").alias("registry_state"),
        F.min("status").alias("status"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("site_time").alias("first_time"),
        F.max("site_time").alias("last_time"),
    )


def series_profile(plan) -> DataFrame:
    """Row, reject, bucket and imputation counts per forecast state."""
    def count_by(df, name):
        return df.groupBy("state").agg(F.count(F.lit(1)).alias(name))

    clean = plan.clean.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_slots"), F.sum(F.col("imputed").cast("long")).alias("n_imputed")
    )
    out = plan.series.select("state")
    for df, name in (
        (plan.routed, "n_rows"), (plan.valid, "n_valid"), (plan.buckets, "n_buckets"),
        (plan.trimmed, "n_kept"),
    ):
        out = out.join(count_by(df, name), "state", "left")
    out = out.join(plan.d0.select("state", "d0"), "state", "left").join(clean, "state", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        "state", z("n_rows").alias("n_rows"), z("n_valid").alias("n_valid"),
        z("n_buckets").alias("n_buckets"), (z("n_buckets") - z("n_kept")).alias("n_trimmed"),
        "d0", z("n_slots").alias("n_slots"), z("n_imputed").alias("n_imputed"),
    )


def tag_weather(observed: DataFrame, forecast: DataFrame) -> DataFrame:
    return observed.select(F.lit("observed").alias("kind"), "*").unionByName(
        forecast.select(F.lit("forecast").alias("kind"), "*")
    )


def weather_duplicates(observed: DataFrame, forecast: DataFrame) -> DataFrame:
    """Weather instants with more than one row per kind, provider and city."""
    rows = tag_weather(observed, forecast)
    keys = ["kind", "source", "city", "date", "time"]
    distinct = rows.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n_distinct"))
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("temperature").alias("temp_min"),
        F.max("temperature").alias("temp_max"),
    ).filter(F.col("n_rows") > 1)
    return agg.join(distinct, keys).select(*keys, "n_rows", "n_distinct", "temp_min", "temp_max")


def weather_coverage(observed: DataFrame, slot_minutes: int = 15, min_temperature: float = 0.0) -> DataFrame:
    """Per provider, city and date: rows, off-grid rows, rejects and usable grid instants."""
    step = slot_minutes * 60
    off = F.col("time") % step != 0
    rejected = F.col("temperature").isNull() | (F.col("temperature") < min_temperature)
    usable = F.when(~off & ~rejected, F.col("time"))
    return observed.groupBy("source", "city", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(off.cast("long")).alias("n_off_grid"),
        F.sum(rejected.cast("long")).alias("n_rejected"),
        F.count_distinct(usable).alias("n_grid_instants"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def outage_gaps(regular: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Maximal runs of empty slots inside each state's regular grid.

    Runs are found with the gaps-and-islands pattern: a running count of
    filled rows labels each run of empty rows, then one aggregate per label.
    The grid starts and ends on filled buckets, so no run touches either end.
    """
    w = Window.partitionBy("state").orderBy("datetime").rowsBetween(Window.unboundedPreceding, 0)
    runs = regular.withColumn("island", F.count("demand").over(w)).filter(F.col("demand").isNull())
    return runs.groupBy("state", "island").agg(
        F.min("datetime").alias("gap_start"), F.max("datetime").alias("gap_end"),
        F.count(F.lit(1)).alias("n_slots"),
    ).select(
        "state", "gap_start", "gap_end", "n_slots",
        (F.col("n_slots") * slot_minutes / 60.0).alias("hours"),
    )


def hidden_forecast_days(series: DataFrame, observed: DataFrame, forecast: DataFrame,
                         provider: str = "FIO") -> DataFrame:
    """Forecast rows ignored because their date is the (partly) last observed date."""
    cities = series.select("state", "city")
    obs = observed.filter(F.col("source") == provider).join(cities, "city").select(
        "state", "date", combine_date_seconds("date", "time").alias("instant")
    )
    last_date = obs.groupBy("state").agg(F.max("date").alias("last_date"))
    last_obs = obs.join(last_date, "state").filter(F.col("date") == F.col("last_date")).groupBy(
        "state", "last_date").agg(F.max("instant").alias("last_obs"))
    fc = forecast.filter(F.col("source") == provider).join(cities, "city").select(
        "state", "date", combine_date_seconds("date", "time").alias("instant")
    )
    on_last = fc.join(last_obs, "state").filter(F.col("date") == F.col("last_date"))
    next_midnight = F.date_add("last_date", 1).cast("timestamp_ntz")
    hours = (wall_seconds(next_midnight) - wall_seconds("last_obs")) / 3600.0
    return on_last.groupBy("state", "last_date", "last_obs").agg(
        F.sum((F.col("instant") > F.col("last_obs")).cast("long")).alias("n_hidden")
    ).select("state", "last_date", "last_obs", "n_hidden", hours.alias("hidden_hours"))


def weather_forecast_skill(observed: DataFrame, forecast: DataFrame) -> DataFrame:
    """Forecast against observed temperature per provider, city and date."""
    def means(df, name):
        return df.withColumn("instant", combine_date_seconds("date", "time")).groupBy(
            "source", "city", "instant").agg(F.avg("temperature").alias(name)).filter(
            F.col(name).isNotNull())

    pairs = means(forecast, "f").join(means(observed, "o"), ["source", "city", "instant"])
    err = F.col("f") - F.col("o")
    return pairs.groupBy("source", "city", F.to_date("instant").alias("date")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.max(F.abs(err)).alias("max_abs_error"),
    )
