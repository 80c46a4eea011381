"""Declared schemas of the input and output tables."""

from pyspark.sql import types as T

REGISTRY = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("regionId", T.IntegerType()),
    ]
)

NORTHERN_FEED = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("site_time", T.TimestampNTZType()),
        T.StructField("load_value", T.DoubleType()),
    ]
)

WESTERN_FEED = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("site_time", T.TimestampNTZType()),
        T.StructField("demand", T.DoubleType()),
    ]
)

WEATHER = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.IntegerType()),  # seconds since local midnight
        T.StructField("temperature", T.DoubleType()),
        T.StructField("dewPoint", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("windSpeed", T.DoubleType()),
        T.StructField("windDirectionDegrees", T.DoubleType()),
        T.StructField("cloudcover", T.DoubleType()),
    ]
)

FORECASTS = T.StructType(
    [
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("time_block", T.IntegerType()),
        T.StructField("demand", T.DoubleType()),
        T.StructField("demand_A", T.DoubleType()),
        T.StructField("AE", T.DoubleType()),
        T.StructField("APE", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("createTS", T.TimestampNTZType()),
        T.StructField("type", T.StringType()),
    ]
)

# Forecast rows of a run carry two more columns: the horizon and whether the
# actual was a filled value.
RUN_FORECASTS = T.StructType(
    FORECASTS.fields
    + [
        T.StructField("horizon", T.IntegerType()),
        T.StructField("actual_imputed", T.BooleanType()),
    ]
)

ACCURACY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("MAE", T.DoubleType()),
        T.StructField("MAPE", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("createTS", T.TimestampNTZType()),
    ]
)
