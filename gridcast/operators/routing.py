"""Registry selection and routing of demand feeds to states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import FORECAST_REGIONS, NORTHERN_REGIONS, WESTERN_REGIONS

FEED_OF_REGION = {**{r: "northern" for r in NORTHERN_REGIONS}, **{r: "western" for r in WESTERN_REGIONS}}


def name_key(c) -> F.Column:
    """Feed and registry state names match with trailing spaces removed and case ignored."""
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def feed_of(region_col) -> F.Column:
    expr = None
    for region, feed in FEED_OF_REGION.items():
        expr = (F.when if expr is None else expr.when)(region_col == region, feed)
    return expr


def select_series(
    registry: DataFrame,
    regions: tuple[str, ...] = FORECAST_REGIONS,
    states: tuple[str, ...] | None = None,
) -> DataFrame:
    """One registry row per state in ``regions``: that of its smallest city."""
    rows = registry.filter(F.col("region").isin(list(regions)))
    if states is not None:
        rows = rows.filter(F.col("state").isin(list(states)))
    first = F.min(F.struct("city", "region", "regionId")).alias("r")
    return rows.groupBy("state").agg(first).select(
        "state", "r.city", "r.region", "r.regionId"
    )


def first_city(registry: DataFrame) -> DataFrame:
    """Every registry state's smallest city with its city, row and region counts."""
    return registry.groupBy("state").agg(
        F.min("city").alias("city"),
        F.count_distinct("city").alias("n_cities"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("region").alias("n_regions"),
    )


def tag_feeds(northern: DataFrame, western: DataFrame) -> DataFrame:
    """Both feeds in one shape: feed, state (as stored), site_time, demand."""
    n = northern.select(
        F.lit("northern").alias("feed"), "state", "site_time",
        F.col("load_value").alias("demand"),
    )
    w = western.select(F.lit("western").alias("feed"), "state", "site_time", "demand")
    return n.unionByName(w)


def route_demand(series: DataFrame, northern: DataFrame, western: DataFrame) -> DataFrame:
    """Readings of each selected state from its own region's feed only.

    Each feed is joined only to the states it serves, so a state's rows in the
    other feed, rows of other regions and of unknown states drop out. The
    series side is a registry-sized dimension table: Spark broadcasts it when
    its measured size is under the broadcast threshold, which also keeps a
    state holding most of a feed's rows from landing in one task; above it
    the join is a sort-merge join with adaptive skew splitting.
    """
    keys = series.select(
        F.col("state").alias("series_state"),
        feed_of(F.col("region")).alias("series_feed"),
        name_key("state").alias("series_key"),
    )
    parts = []
    for feed, df, value in (("northern", northern, "load_value"), ("western", western, "demand")):
        mine = keys.filter(F.col("series_feed") == feed)
        parts.append(
            df.join(mine, name_key(df["state"]) == mine["series_key"]).select(
                F.col("series_state").alias("state"),
                "site_time",
                F.col(value).alias("demand"),
            )
        )
    return parts[0].unionByName(parts[1])


def feed_status(registry: DataFrame, series: DataFrame, feeds: DataFrame) -> DataFrame:
    """Classify every feed row against the registry.

    Adds ``registry_state`` and ``status``: routed, wrong_feed,
    not_forecast_region or unknown_state.
    """
    known = (
        registry.select(name_key("state").alias("k"), F.col("state").alias("reg_state"))
        .groupBy("k")
        .agg(F.min("reg_state").alias("reg_state"))
    )
    chosen = series.select(
        name_key("state").alias("k2"),
        F.col("state").alias("sel_state"),
        feed_of(F.col("region")).alias("sel_feed"),
    )
    key = name_key(feeds["state"])
    joined = feeds.join(known, key == known["k"], "left").join(
        chosen, key == chosen["k2"], "left"
    )
    status = (
        F.when(F.col("reg_state").isNull(), "unknown_state")
        .when(F.col("sel_state").isNull(), "not_forecast_region")
        .when(F.col("sel_feed") != F.col("feed"), "wrong_feed")
        .otherwise("routed")
    )
    return joined.select(
        *feeds.columns,
        F.coalesce("sel_state", "reg_state").alias("registry_state"),
        status.alias("status"),
    )
