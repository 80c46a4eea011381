"""Likely ranges of forecasts from earlier backtests, on made-up stored rows."""

from __future__ import annotations

import datetime as dt

import pytest

from gridcast import schemas
from gridcast.plans.history import forecast_bands


def stored(spark, rows):
    """Rows of (type, run day, target day, demand, actual) of one state and slot."""
    fields = dict.fromkeys(schemas.FORECASTS.fieldNames())
    return spark.createDataFrame([tuple((fields | {
        "state": "a", "time_block": 1, "type": kind, "createTS": dt.datetime(2024, 5, run, 14), "datetime": dt.datetime(2024, 5, target),
        "demand": demand, "demand_A": actual}).values()) for kind, run, target, demand, actual in rows], schemas.FORECASTS)


HISTORY = [("tested", 1, 1, 100.0, 120.0), ("tested", 2, 1, 100.0, 90.0), ("tested", 3, 2, 50.0, 50.0)]


def test_range_of_a_forecast(spark):
    odd = [("tested", 2, 1, 0.0, 5.0), ("tested", 2, 1, 10.0, None), ("tested", 2, 1, 10.0, float("nan")), ("tested", 2, 1, None, 5.0)]
    row = forecast_bands(stored(spark, [*HISTORY, *odd, ("live", 3, 5, 200.0, None)])).first()
    assert row.n_history == 3 and [row.low, row.middle, row.high] == pytest.approx([184, 200, 232])


def test_later_backtests_and_missing_values(spark):
    rows = [("live", 1, 3, 100.0, None), ("live", 2, 4, 100.0, None), ("live", 2, 5, None, None), ("live", 3, 5, None, None)]
    before = stored(spark, [("live", 1, 2, 7.0, None)])
    got = {r.datetime.day: r for r in forecast_bands(stored(spark, [*HISTORY, *rows])).collect()}
    assert [(d, got[d].n_history, got[d].middle) for d in (3, 4, 5)] == [(3, 1, 120.0), (4, 2, pytest.approx(105.0)), (5, 3, None)]
    row = forecast_bands(before).first()
    assert (row.n_history, row.low, row.forecast) == (0, None, 7.0)
    assert forecast_bands(before.limit(0)).collect() == []
