"""Hand-worked cases of the intraday forecast and of checks on past days. All demand is made up for the test."""

import datetime as dt

import pytest

from gridcast.config import WEATHER_COLUMNS
from gridcast.plans.analytics import unusual_days
from gridcast.plans.history import forecast_deviation, live_vs_backtest

FIRST = dt.date(2024, 5, 1)
CLEAN = "state string, datetime timestamp_ntz, date date, tb int, demand double, imputed boolean"


def at(day, tb):
    return dt.datetime.combine(FIRST, dt.time()) + dt.timedelta(days=day, minutes=15 * (tb - 1))


def clean(spark, days, demand, state="a"):
    return spark.createDataFrame([(state, at(d, tb), at(d, tb).date(), tb, float(demand(d, tb)), False)
                                  for d in range(days) for tb in range(1, 97)], CLEAN)


def weather(spark, days):
    rows = [("a", at(d, tb), *[float(100 * d + tb + k) for k in range(len(WEATHER_COLUMNS))]) for d in range(days) for tb in range(1, 97)]
    return spark.createDataFrame(rows, "state string, datetime timestamp_ntz, " + ", ".join(f"{c} double" for c in WEATHER_COLUMNS))


def test_unusual_day_with_half_the_energy_at_other_times(spark):
    usual = {1: 100, 2: 300}
    rows = [("a", at(d, tb), at(d, tb).date(), tb, 100.0 if d == 14 else float(usual[tb]), d in (7, 20)) for d in range(29) for tb in usual]
    found = {(r.date - FIRST).days: r for r in unusual_days(spark.createDataFrame(rows, CLEAN)).collect()}
    assert (found[14].n_slots, found[14].demand_sum, found[14].usual_sum, found[14].level) == (2, 200, 400, -0.5)
    assert found[14].shape == pytest.approx(0.25)
    assert not {7, 20} & set(found) and found[15].level == 0
    # Day 28 has days 14 and 21 before it: the medians are 100 and 200.
    assert (found[28].usual_sum, found[28].level) == (300, pytest.approx(1 / 3))


def test_live_and_backtest_errors_cover_the_same_slots(spark):
    nan = float("nan")
    rows = [("a", at(0, 1), "live", 105.0, None), ("a", at(0, 1), "live", 115.0, None), ("a", at(0, 1), "live", nan, None),
            ("a", at(0, 1), "tested", 97.0, 100.0), ("a", at(0, 2), "live", 500.0, None), ("a", at(0, 3), "tested", 1.0, 9.0)]
    stored = spark.createDataFrame(rows, "state string, datetime timestamp_ntz, type string, demand double, demand_A double")
    assert [tuple(r) for r in live_vs_backtest(stored).collect()] == [("a", FIRST, 1, 10.0, 3.0, 7.0)]


def test_deviation_is_signed_and_has_no_share_of_zero(spark):
    means = spark.createDataFrame([("a", at(0, 1), 100.0, 2), ("a", at(0, 2), 0.0, 1), ("b", at(0, 1), 1.0, 1)],
                                  "state string, bucket timestamp_ntz, demand double, n_readings long")
    latest = spark.createDataFrame([("a", at(0, k), at(-2, 1), f) for k, f in ((1, 95.0), (2, 5.0), (3, 1.0))],
                                   "state string, datetime timestamp_ntz, createTS timestamp_ntz, demand double")
    rows = sorted(forecast_deviation(means, latest).collect())
    assert [(r.forecast, r.actual, r.n_readings, r.error, r.error_pct) for r in rows] == [(95, 100, 2, -5, -5), (5, 0, 1, 5, None)]
