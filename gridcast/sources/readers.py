"""Batch and stream readers with declared schemas.

Tables are Parquet files or folders. Any source Spark can read (for example
``spark.read.jdbc``) can be passed to the operators instead, as long as it has
the same columns.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridcast import schemas


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` in folder ``base`` (``name.parquet`` if present)."""
    path = os.path.join(base, f"{name}.parquet")
    return path if os.path.exists(path) or "://" in base else os.path.join(base, name)


def _read(spark: SparkSession, schema, path: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, schemas.REGISTRY, path)


def read_northern(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, schemas.NORTHERN_FEED, path)


def read_western(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, schemas.WESTERN_FEED, path)


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, schemas.WEATHER, path)


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, schemas.FORECASTS, path)


def read_feed_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream of files.

    ``path`` may be a folder that new files land in, or a single file, which is
    then read through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


@dataclass
class Inputs:
    """The raw tables of one forecasting deployment."""

    registry: DataFrame
    northern: DataFrame
    western: DataFrame
    observed: DataFrame
    forecast: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.registry.sparkSession


def load_inputs(spark: SparkSession, base: str) -> Inputs:
    """Read registry, both demand feeds and both weather tables from ``base``."""
    return Inputs(
        registry=read_registry(spark, table_path(base, "city_registry")),
        northern=read_northern(spark, table_path(base, "northern_load")),
        western=read_western(spark, table_path(base, "western_demand")),
        observed=read_weather(spark, table_path(base, "weather_observed")),
        forecast=read_weather(spark, table_path(base, "weather_forecast")),
    )


def load_stored_forecasts(spark: SparkSession, base: str) -> DataFrame:
    return read_forecasts(spark, table_path(base, "stored_forecasts"))


def load_stored_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, schemas.ACCURACY, table_path(base, "stored_accuracy"))
