"""gridcast: many-series electricity demand preparation and forecasting on Spark.

Every operator is a function from DataFrames to a DataFrame. Series, time-of-day
slots, horizons and run types are columns, so one plan processes any number of
series; nothing loops over data on the driver.
"""

__all__ = ["config"]
