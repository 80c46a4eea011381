"""Stored tables survive reruns, partial reruns, restarts and empty inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from gridcast import jobs, schemas
from gridcast.config import RunConfig
from gridcast.plans import history
from gridcast.sources.sinks import read_run_table, write_run_partitions


def accuracy(spark, rows):
    day = dt.date(2024, 5, 1)
    return spark.createDataFrame(
        [(day, mae, None, state, "N1", 1, dt.datetime(2024, 5, run, 14)) for run, state, mae in rows], schemas.ACCURACY)


def test_rerun_of_one_state_keeps_the_others(spark, tmp_path):
    path = str(tmp_path / "accuracy")
    write_run_partitions(accuracy(spark, [(2, "a", 1.0), (2, "b", 1.0), (2, None, 1.0)]), path)
    write_run_partitions(accuracy(spark, [(3, "a", 2.0)]), path)
    for _ in range(2):
        write_run_partitions(accuracy(spark, [(2, "a", 9.0), (2, None, 9.0)]), path)
    stored = read_run_table(spark, path, schemas.ACCURACY).collect()
    assert sorted((r.createTS.day, r.state or "", r.MAE) for r in stored) == [(2, "", 9.0), (2, "a", 9.0), (2, "b", 1.0), (3, "a", 2.0)]


def test_empty_inputs_give_empty_tables(spark, tmp_path, sf001):
    for name in ("northern_load", "western_demand", "weather_observed", "weather_forecast", "stored_forecasts", "city_registry"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        (rows if name == "city_registry" else rows.limit(0)).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.feed_quarantine, jobs.land_weather, jobs.land_demand_readings, jobs.forecast_history_dedup):
        assert job(spark, str(tmp_path)).collect() == []


def test_audit_accepts_missing_errors_of_missing_predictions(spark):
    fields = {f.name: None for f in schemas.FORECASTS.fields}
    rows = [fields | {"state": "a", "time_block": k, "demand": p, "demand_A": 10.0, "AE": ae, "APE": ape}
            for k, (p, ae, ape) in enumerate([(None, None, None), (9.0, 1.0, 10.0), (9.0, None, None), (None, 1.0, 10.0)])]
    stored = spark.createDataFrame([tuple(r.values()) for r in rows], schemas.FORECASTS)
    assert history.forecast_table_audit(stored).first().n_bad_error == 2


@pytest.mark.parametrize(("utc", "day", "slot"), [((30, 18, 29), 30, 96), ((30, 18, 30), 31, 1)])
def test_run_at_an_instant_uses_local_time(utc, day, slot):
    cfg = RunConfig.at(dt.datetime(2024, 5, *utc, tzinfo=dt.timezone.utc))
    assert (cfg.today, cfg.as_of_slot) == (dt.date(2024, 5, day), slot)


def test_run_at_an_instant_needs_a_zone():
    with pytest.raises(ValueError, match="time zone"):
        RunConfig.at(dt.datetime(2024, 5, 30))
