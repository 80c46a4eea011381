"""Weather: provider rows of each state's city, stitched, aligned and filled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import WEATHER_COLUMNS, RunConfig
from gridcast.functions import combine_date_seconds, date_literal
from gridcast.operators import fill, grid


def city_weather(
    series: DataFrame, observed: DataFrame, forecast: DataFrame, cfg: RunConfig
) -> DataFrame:
    """Observed and forecast rows of each state's city from the configured provider.

    Forecasts are capped at two days after the as-of date. The provider and the
    date cap are pushed to the Parquet scan; cities come from the registry-sized
    series table, which Spark broadcasts when its measured size allows.
    """
    cities = series.select("state", "city")
    cap = date_literal(cfg.today + dt.timedelta(days=2))
    cols = ["date", "time", *WEATHER_COLUMNS]
    obs = observed.filter(F.col("source") == cfg.provider).join(cities, "city").select(
        "state", F.lit("observed").alias("kind"), *cols
    )
    fc = (
        forecast.filter((F.col("source") == cfg.provider) & (F.col("date") <= cap))
        .join(cities, "city")
        .select("state", F.lit("forecast").alias("kind"), *cols)
    )
    return obs.unionByName(fc)


def stitch_weather(
    rows: DataFrame, min_temperature: float = 0.0, since: DataFrame | None = None
) -> DataFrame:
    """Observed rows plus forecast rows dated after the last observed date.

    The last observed date L is taken per state before any value filter; when
    ``since`` (state, d0) is given, only observed rows from d0 count. Rows with
    missing or too low temperature are then dropped.
    """
    if since is not None:
        rows = rows.join(since.select("state", "d0"), "state").filter(
            (F.col("kind") == "forecast") | (F.col("date") >= F.col("d0"))
        ).drop("d0")
    last = rows.filter(F.col("kind") == "observed").groupBy("state").agg(
        F.max("date").alias("last_obs_date")
    )
    keep = (F.col("kind") == "observed") | F.col("last_obs_date").isNull() | (
        F.col("date") > F.col("last_obs_date")
    )
    return (
        rows.join(last, "state", "left")
        .filter(keep)
        .filter(F.col("temperature").isNotNull() & (F.col("temperature") >= min_temperature))
        .select(
            "state", "kind",
            combine_date_seconds("date", "time").alias("instant"),
            *WEATHER_COLUMNS,
        )
    )


def align_weather(stitched: DataFrame, spine: DataFrame, d0: DataFrame) -> DataFrame:
    """Stitched rows from each state's d0 placed on its grid; exact instants only."""
    rows = stitched.join(d0.select("state", "d0"), "state").filter(
        F.to_date("instant") >= F.col("d0")
    )
    out = grid.align_to_grid(spine.select("state", "datetime", "date", "tb"), rows, WEATHER_COLUMNS)
    return out.select("state", "datetime", "date", "tb", *WEATHER_COLUMNS)


def clean_weather(
    series: DataFrame, observed: DataFrame, forecast: DataFrame, d0: DataFrame,
    spine: DataFrame, cfg: RunConfig,
) -> DataFrame:
    """Gap-filled weather per state on its grid from d0 through two days after as-of."""
    rows = stitch_weather(city_weather(series.join(d0.select("state"), "state"), observed, forecast, cfg), cfg.min_temperature, since=d0)
    aligned = grid.align_to_grid(spine.select("state", "datetime", "date", "tb"), rows, WEATHER_COLUMNS)
    return fill.interpolate_time(aligned.select("state", "datetime", "date", "tb", *WEATHER_COLUMNS), WEATHER_COLUMNS)


def interpolate_observed(observed: DataFrame, slot_minutes: int = 15,
                         min_temperature: float = 0.0) -> DataFrame:
    """Every provider and city's observed weather filled on its own slot grid."""
    keys = ("source", "city")
    step = slot_minutes * 60
    rows = observed.filter(
        F.col("temperature").isNotNull() & (F.col("temperature") >= min_temperature)
    ).withColumn("instant", combine_date_seconds("date", "time"))
    on_grid = rows.filter(F.col("time") % step == 0)
    bounds = on_grid.groupBy(*keys).agg(F.min("instant").alias("b0"), F.max("instant").alias("b1"))
    spine = bounds.select(
        *keys,
        F.explode(F.sequence("b0", "b1", F.expr(f"INTERVAL {slot_minutes} MINUTES"))).alias("datetime"),
    )
    aligned = grid.align_to_grid(spine, on_grid, WEATHER_COLUMNS, keys=keys)
    filled = fill.interpolate_time(aligned, WEATHER_COLUMNS, keys=keys)
    return filled.select(*keys, "datetime", *WEATHER_COLUMNS)


def gap_hours(rows: DataFrame, d0: DataFrame, cfg: RunConfig) -> DataFrame:
    """Where each hour of a state's clean weather comes from, counted by day.

    ``rows`` are those of ``city_weather``. An hour with a usable row (one that is
    kept and lies on the grid) is observed or else forecast. Any other lies
    between usable rows and is bridged by interpolation, comes after the last one
    and repeats it (carried), or has none before it (empty). Only a state's first and last
    usable hour matter for that, so no hour looks for its neighbours.
    """
    hour = (F.unix_date(F.to_date("instant")) * 24 + F.hour("instant")).alias("hour")
    usable = stitch_weather(rows, cfg.min_temperature, since=d0).join(d0.select("state", "d0"), "state").filter(
        (F.to_date("instant") >= F.col("d0")) & (F.minute("instant") % cfg.slot_minutes == 0) & (F.second("instant") == 0))
    hours = usable.groupBy("state", hour).agg(F.max(F.col("kind") == "observed").alias("observed"))
    bounds = hours.groupBy("state").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    end = date_literal(cfg.today + dt.timedelta(days=2))
    grid_hours = d0.filter(F.col("d0") <= end).select("state", F.explode(F.sequence("d0", end)).alias("date")).select(
        "state", "date", F.explode(F.sequence(F.unix_date("date") * 24, F.unix_date("date") * 24 + 23)).alias("hour"))
    origin = (
        F.when(F.col("observed"), "observed").when(~F.col("observed"), "forecast")
        .when((F.col("hour") > F.col("first")) & (F.col("hour") < F.col("last")), "bridged")
        .when(F.col("hour") > F.col("last"), "carried").otherwise("empty")
    )
    found = grid_hours.join(hours, ["state", "hour"], "left").join(bounds, "state", "left").withColumn("origin", origin)
    return found.groupBy("state", "date").agg(*[
        F.count_if(F.col("origin") == name).alias(f"{name}_hours") for name in ("observed", "forecast", "bridged", "carried", "empty")])
