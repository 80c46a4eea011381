"""Named streaming jobs: each takes (spark, folder of input tables).

Each runs its stream over everything available in the folder and returns the
maintained table. That table and the checkpoint lie in the folder ``tables``; a
later run with the same folder goes on where the last one ended. Without it they
go into a new folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.config import RunConfig
from gridcast.operators import routing
from gridcast.plans.history import forecast_deviation, latest_forecast
from gridcast.sources.readers import load_stored_forecasts, read_registry, table_path
from gridcast.sources.sinks import new_job_dir
from gridcast.streaming import feeds

CFG = RunConfig()


def _valid(spark: SparkSession, base: str) -> DataFrame:
    series = routing.select_series(read_registry(spark, table_path(base, "city_registry")))
    stream = feeds.feed_streams(spark, table_path(base, "northern_load"), table_path(base, "western_demand"))
    return feeds.routed_valid(stream, series, CFG.as_of, CFG.minimum)


def stream_feed_landing(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Both feeds landed as streams into the conformed readings table."""
    return feeds.land_feeds_stream(spark, table_path(base, "northern_load"),
                                   table_path(base, "western_demand"),
                                   tables or new_job_dir(spark, "stream_feed_landing"))


def stream_bucket_means(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Quarter-hour demand means per forecast state, kept current from the feeds."""
    return feeds.bucket_means_stream(_valid(spark, base), tables or new_job_dir(spark, "stream_bucket_means"))


def stream_latest_reading(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Newest valid reading per forecast state, from the feed streams."""
    return feeds.latest_reading_stream(_valid(spark, base), tables or new_job_dir(spark, "stream_latest_reading"))


def stream_daily_completeness(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Quarter-hours with valid readings per state and day, from the feed streams."""
    return feeds.daily_completeness_stream(_valid(spark, base),
                                           tables or new_job_dir(spark, "stream_daily_completeness"))


def stream_outage_alerts(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Gaps of over an hour without valid readings, per forecast state."""
    return feeds.outage_alerts_stream(_valid(spark, base), tables or new_job_dir(spark, "stream_outage_alerts"))


def stream_weather_upsert(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Observed weather merged into one record per provider, city and instant."""
    return feeds.weather_upsert_stream(spark, table_path(base, "weather_observed"),
                                       tables or new_job_dir(spark, "stream_weather_upsert"))


def stream_forecast_accuracy(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Running backtest accuracy per state over the appended forecast table."""
    return feeds.forecast_accuracy_stream(spark, table_path(base, "stored_forecasts"),
                                          tables or new_job_dir(spark, "stream_forecast_accuracy"))


def stream_forecast_deviation(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Streamed demand against the latest live forecast of the same quarter-hour."""
    means = feeds.bucket_means_stream(_valid(spark, base), tables or new_job_dir(spark, "stream_forecast_deviation"))
    return forecast_deviation(means, latest_forecast(load_stored_forecasts(spark, base)))
