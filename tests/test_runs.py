"""Stored runs: one commit for several tables, reruns, scheduled starts, and backfilled days that equal single runs."""

from __future__ import annotations

import datetime as dt

import pytest

from gridcast import schemas
from gridcast.config import RunConfig
from gridcast.plans import experiments, run
from gridcast.plans.run import  scheduled_runs
from gridcast.sources.readers import load_inputs, load_stored_accuracy, load_stored_forecasts
from tests.frames import assert_same_rows


def accuracy(spark, rows):
    """Rows of (run day, state, MAE)."""
    return spark.createDataFrame(
        [(dt.date(2024, 5, 1), mae, None, state, "N1", 1, dt.datetime(2024, 5, run, 14)) for run, state, mae in rows], schemas.ACCURACY)


def content(store, table="accuracy"):
    return sorted((r.createTS.day, r.state or "", r.MAE) for r in store.read(table, schemas.ACCURACY).collect())


def test_scheduled_runs_grow_lasting_tables(spark, sf001, tmp_path):
    inputs, stored, scores = load_inputs(spark, sf001), load_stored_forecasts(spark, sf001), load_stored_accuracy(spark, sf001)
    starts = [dt.datetime(2024, 5, 29, 18, m, tzinfo=dt.timezone.utc) for m in (20, 35)]
    rows = lambda store: store.read("forecasts", schemas.FORECASTS).toPandas()
    store = scheduled_runs(inputs, stored, scores, starts, str(tmp_path))
    first, n = rows(store), store.read("accuracy", schemas.ACCURACY).count()
    new = first[first.createTS > "2024-05-29 23:00"]
    states = new.state.nunique()
    assert states and len(new) == 2 * 192 * states and len(first) == stored.count() + len(new)
    assert n == scores.count() + 2 * states
    # Just before midnight the run stamps 23:45 and predicts two days after the 29th; just after it, after the 30th.
    assert new[new.type == "live"].groupby("createTS").date.agg(lambda d: set(map(str, d))).to_dict() == {
        dt.datetime(2024, 5, 29, 23, 45): {"2024-05-31"}, dt.datetime(2024, 5, 30): {"2024-06-01"}}
    scheduled_runs(inputs, stored, scores, starts[:1], str(tmp_path))
    assert_same_rows(rows(store), first)
    assert store.read("accuracy", schemas.ACCURACY).count() == n


def test_a_weather_scenario_cleans_demand_once(spark, sf001, monkeypatch):
    cleaned = []

    class Counted(run.DemandPlan):
        def __init__(self, *args, **settings):
            super().__init__(*args, **settings)
            cleaned.append(self)

    monkeypatch.setattr(run, "DemandPlan", Counted)
    rows = experiments.temperature_scenario(load_inputs(spark, sf001), RunConfig(), 2.0)
    assert len(cleaned) == 1 and {"base_demand", "scenario_demand"} <= set(rows.columns)
