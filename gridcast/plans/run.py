"""The daily forecasting job and its variants, composed from the stage plans."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.config import WEATHER_COLUMNS, BoostParams, RunConfig
from gridcast.functions import date_literal, ts_literal
from gridcast.operators import fill, grid
from gridcast.plans import features, forecast, weather
from gridcast.plans.demand import DemandPlan
from gridcast.sources.readers import Inputs
from gridcast.sources.run_store import RunStore
from gridcast.sources.sinks import cut_lineage


@dataclass
class ForecastPlan:
    """Every stage of one forecast run, built lazily from the raw inputs."""

    inputs: Inputs
    cfg: RunConfig

    @cached_property
    def demand(self) -> DemandPlan:
        return DemandPlan(self.inputs, self.cfg, materialize=True, materialize_clean=True)

    @cached_property
    def clean_demand(self) -> DataFrame:
        return self.demand.clean

    @cached_property
    def weather_spine(self) -> DataFrame:
        """The clean demand and two more days without any."""
        columns = ["state", "datetime", "date", "tb"]
        later = self.demand.spine(2).filter(F.col("date") > date_literal(self.cfg.today))
        return self.clean_demand.select(*columns, "demand").unionByName(later.select(*columns), allowMissingColumns=True)

    @cached_property
    def weather_rows(self) -> DataFrame:
        """Weather of each state's city from its first complete day on, at the instants it was reported for."""
        d = self.demand
        rows = weather.city_weather(d.series.join(d.d0.select("state"), "state"), self.inputs.observed, self.inputs.forecast, self.cfg)
        return weather.stitch_weather(rows, self.cfg.min_temperature, since=d.d0)

    @property
    def series(self) -> DataFrame:
        """Every state's demand grid and weather rows, which the tasks that work on whole series put together."""
        return grid.stacked(self.weather_spine.select("state", "datetime", "demand"), self.weather_rows, WEATHER_COLUMNS)

    @cached_property
    def weather_and_demand(self) -> DataFrame:
        """Clean weather through two days after as-of, with clean demand where there is any."""
        aligned = grid.align_to_grid(self.weather_spine, self.weather_rows, WEATHER_COLUMNS)
        return fill.interpolate_time(aligned.select("state", "datetime", "date", "tb", *WEATHER_COLUMNS, "demand"), WEATHER_COLUMNS)

    @property
    def clean_weather(self) -> DataFrame:
        return self.weather_and_demand.drop("demand")

    @cached_property
    def covariates(self) -> DataFrame:
        return features.short_lags(self.weather_and_demand)

    def model_inputs(self, origins: DataFrame, scoring_only: bool = False) -> DataFrame:
        return forecast.model_inputs(self.series, origins, self.cfg, scoring_only)

    def origins(self, anchors=None, as_of_slot=None) -> DataFrame:
        return forecast.forecast_origins(self.demand.d0, self.cfg, anchors, as_of_slot)

    def predictions(self, origins: DataFrame, params: BoostParams | None = None,
                    mode: str = "boost", rounds_list=None, features=None) -> DataFrame:
        from gridcast.config import FEATURES

        return forecast.fit_models(
            self.series, origins, params or self.cfg.boost, mode, rounds_list,
            features or FEATURES, self.cfg,
        )

    def records(self, origins: DataFrame, predictions: DataFrame) -> DataFrame:
        return forecast.forecast_records(
            origins, predictions, self.clean_demand, self.demand.series, self.cfg
        )

    @cached_property
    def forecast_rows(self) -> DataFrame:
        o = self.origins()
        return self.records(o, self.predictions(o))


def run_forecast(inputs: Inputs, cfg: RunConfig, out_dir: str) -> DataFrame:
    """The daily job: backtest and live forecasts, backtest accuracy and the state of every model.

    Adds to the tables ``forecasts``, ``accuracy`` and ``models`` of the run store
    in ``out_dir``, in one commit. A rerun for the same as-of replaces its states'
    rows. Returns the run's forecast rows as stored.
    """
    plan, store = ForecastPlan(inputs, cfg), RunStore(inputs.spark, out_dir)
    origins = plan.origins()
    fitted = cut_lineage(plan.predictions(origins))
    rows = cut_lineage(plan.records(origins, fitted))
    models = fitted.select("state", "type", "tb", "horizon", "n_train", "status").withColumn("createTS", ts_literal(cfg.create_ts))
    store.commit({"forecasts": rows, "accuracy": forecast.daily_accuracy(rows), "models": models})
    return store.read("forecasts", schemas.RUN_FORECASTS, {cfg.run})


def as_of_inputs(inputs: Inputs, as_of: dt.datetime) -> Inputs:
    """What existed at ``as_of``: readings up to it and observations dated up to its day."""
    return Inputs(
        inputs.registry,
        inputs.northern.filter(F.col("site_time") <= ts_literal(as_of)),
        inputs.western.filter(F.col("site_time") <= ts_literal(as_of)),
        inputs.observed.filter(F.col("date") <= date_literal(as_of.date())),
        inputs.forecast,
    )


def scheduled_runs(inputs: Inputs, forecasts: DataFrame, accuracy: DataFrame, instants, out_dir: str,
                   zone: str = "Asia/Kolkata") -> RunStore:
    """Start the daily job at each instant (with a time zone), on tables that last from start to start.

    A new store begins with the rows of earlier runs in ``forecasts`` and
    ``accuracy``. Every run takes its day and slot from its own instant in local
    time and sees only what existed then.
    """
    store = RunStore(inputs.spark, out_dir)
    if not store.entries()[0]:
        store.commit({"forecasts": forecasts, "accuracy": accuracy})
    for instant in instants:
        cfg = RunConfig.at(instant, zone)
        run_forecast(as_of_inputs(inputs, cfg.as_of), cfg, out_dir)
    return store


def rolling_backtest(inputs: Inputs, cfg: RunConfig, first: dt.date | None = None,
                     last: dt.date | None = None, as_of_slot: int | None = None) -> DataFrame:
    """Backtest every anchor day of a range, with daily accuracy per state and anchor.

    All anchors share one cleaning run (as of ``cfg.as_of``); their models are
    fitted in the same grouped job, one group per state, horizon and slot.
    """
    first = first or dt.date(2024, 5, 1)
    last = last or cfg.today - dt.timedelta(days=3)
    days = (last - first).days + 1
    anchors = [("tested", first + dt.timedelta(days=i)) for i in range(max(days, 0))]
    plan = ForecastPlan(inputs, cfg)
    o = plan.origins(anchors, as_of_slot)
    recs = plan.records(o, plan.predictions(o))
    from gridcast.functions import round3

    return (
        recs.groupBy("state", F.date_sub("date", cfg.horizons[0]).alias("anchor"), "date")
        .agg(
            round3(F.avg("AE")).alias("MAE"),
            round3(F.avg("APE")).alias("MAPE"),
            F.count("demand").cast("int").alias("n_predicted"),
        )
        .select("state", "anchor", "date", "MAE", "MAPE", "n_predicted")
    )
