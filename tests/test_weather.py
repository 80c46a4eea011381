"""Weather rules on small made-up rows that change every hour and day, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from gridcast import schemas
from gridcast.config import WEATHER_COLUMNS, RunConfig
from gridcast.functions import date_literal
from gridcast.operators.grid import time_spine
from gridcast.plans import features, weather
from pyspark.sql import functions as F

CFG = RunConfig(as_of=dt.datetime(2024, 5, 3, 10, 7))


def day(d):
    return dt.date(2024, 5, d)


def table(spark, rows):
    """Rows of (source, city, day, hour, temperature); other measures are the temperature plus their place."""
    return spark.createDataFrame(
        [(s, c, day(d), int(h * 3600), t, *[None if t is None else t + k for k in range(1, 6)]) for s, c, d, h, t in rows], schemas.WEATHER)


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame([("A", "x", "N1", 1), ("B", "x", "W1", 4), ("C", "y", "N2", 2)], "state string, city string, region string, regionId int")


def test_city_rows_by_provider_and_date_cap(spark, series):
    observed = table(spark, [("FIO", "x", 1, 0, 10.0), ("OWM", "x", 1, 0, 99.0), ("FIO", "z", 1, 0, 99.0)])
    forecast = table(spark, [("FIO", "x", 5, 0, 20.0), ("FIO", "x", 6, 0, 99.0), ("FIO", "y", 2, 0, 21.0), ("IMDX", "y", 2, 0, 99.0)])
    rows = weather.city_weather(series, observed, forecast, CFG).select("state", "kind", "temperature").collect()
    assert sorted(map(tuple, rows)) == [("A", "forecast", 20.0), ("A", "observed", 10.0), ("B", "forecast", 20.0), ("B", "observed", 10.0), ("C", "forecast", 21.0)]


def test_forecasts_follow_only_after_the_last_observed_day(spark, series):
    observed = table(spark, [("FIO", "x", 1, 0, 10.0), ("FIO", "x", 2, 3, None), ("FIO", "x", 1, 5, -1.0)])
    forecast = table(spark, [("FIO", "x", 2, 12, 98.0), ("FIO", "x", 3, 0, 30.0), ("FIO", "y", 1, 0, 31.0), ("FIO", "x", 3, 1, None)])
    rows = weather.stitch_weather(weather.city_weather(series.filter("state <> 'B'"), observed, forecast, CFG))
    # The unusable observation of the 2nd still hides that day's forecast; C has no observations at all.
    assert sorted((r.state, r.kind, r.instant.day, r.temperature) for r in rows.collect()) == [
        ("A", "forecast", 3, 30.0), ("A", "observed", 1, 10.0), ("C", "forecast", 1, 31.0)]
    since = spark.createDataFrame([("A", day(3))], "state string, d0 date")
    rows = weather.stitch_weather(weather.city_weather(series, observed, forecast, CFG), since=since)
    assert sorted(r.temperature for r in rows.collect()) == [30.0, 98.0]  # Observations before d0 hide nothing.


def test_clean_weather_averages_interpolates_and_repeats(spark, series):
    d0 = spark.createDataFrame([("A", day(2))], "state string, d0 date")
    observed = table(spark, [("FIO", "x", 1, 0, 50.0), ("FIO", "x", 2, 0, 10.0), ("FIO", "x", 2, 0, 14.0), ("FIO", "x", 2, 1, 16.0), ("FIO", "x", 2, 0.6, 99.0)])
    clean = weather.clean_weather(series, observed, table(spark, []), d0, time_spine(d0, day(5)), CFG)
    rows = {r.datetime: r for r in clean.collect()}
    assert len(rows) == 4 * 96
    at = lambda *t: rows[dt.datetime(2024, 5, *t)]
    assert [at(2, 0, m).temperature for m in (0, 15, 30, 45)] == [12.0, 13.0, 14.0, 15.0]
    assert at(2, 0, 30).cloudcover == 19.0 and at(5, 23, 45).temperature == 16.0


def test_models_see_the_weather_of_their_target_day(spark):
    """Weather and demand change with the day, so a wrong lead or lag gives another number."""
    spine = time_spine(spark.range(1).select(F.lit("A").alias("state"), date_literal(day(1)).alias("d0")), day(16))
    rows = spine.withColumn("demand", F.dayofmonth("date") * 1000.0 + F.col("tb"))
    grid = spine.select("*", *[(F.dayofmonth("date") * 100.0 + k).alias(c) for k, c in enumerate(WEATHER_COLUMNS)])
    future = {(r.horizon, r.datetime.day): r for r in features.future_covariates(grid).filter("hour(datetime) = 5 and minute(datetime) = 0").collect()}
    assert (future[2, 3].temperature, future[3, 3].cloudcover, future[3, 14].temperature) == (500.0, 605.0, None)
    cfg = RunConfig(as_of=dt.datetime(2024, 5, 14, 10))
    table = features.supervised_table(features.covariate_grid(grid, rows), cfg)
    got = {(r.horizon, r.date.day): r for r in table.filter("tb = 7").collect()}
    assert {d for _, d in got} == set(range(9, 15))  # Eight days of warm-up, through the as-of date.
    r = got[3, 10]
    assert (r.temperature, r.humidity, r.demand, r.demand_lag1, r.demand_lag2, r.demand_week, r.label) == (
        1300.0, 1302.0, 10007.0, 10006.0, 10005.0, 3007.0, 13007.0)


def test_gap_hours(spark, series):
    d0 = spark.createDataFrame([("A", day(2)), ("C", day(4))], "state string, d0 date")
    observed = table(spark, [("FIO", "x", 2, 0, 1.0), ("FIO", "x", 2, 0, 1.0), ("FIO", "x", 2, 3, 1.0), ("FIO", "x", 2, 5 + 7 / 60, 1.0), ("FIO", "x", 2, 7, None)])
    forecast = table(spark, [("FIO", "x", 2, 9, 1.0), ("FIO", "y", 4, 2, 5.0), ("FIO", "y", 5, 1, 5.0)])
    hours = lambda forecast: {(r.state, r.date.day): tuple(r[2:]) for r in weather.gap_hours(
        weather.city_weather(series, observed, forecast, CFG), d0, CFG).collect()}
    got = hours(forecast)
    assert got[("A", 2)] == (2, 0, 2, 20, 0) and got[("A", 5)] == (0, 0, 0, 24, 0)
    assert got[("C", 4)] == (0, 1, 21, 0, 2) and got[("C", 5)] == (0, 1, 1, 22, 0)
    assert set(got) == {("A", d) for d in (2, 3, 4, 5)} | {("C", 4), ("C", 5)}
    assert hours(forecast.limit(0))[("C", 4)] == (0, 0, 0, 0, 24)
