"""Named jobs: each takes (spark, folder of input tables) and returns a DataFrame.

These are the entry points a scheduler calls. Each reads the raw tables from
the folder, runs the default run configuration (as of 2024-05-30 14:07, 15
minute slots) and returns a lazy DataFrame; sink jobs also write their tables
under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.config import WEATHER_COLUMNS, RunConfig
from gridcast.functions import abs_error, pct_error, round3, ts_literal
from gridcast.operators import clean, grid, routing
from gridcast.plans import analytics, audit, experiments, features, forecast, history, landing, weather
from gridcast.plans.backfill import backfill
from gridcast.plans.demand import DemandPlan
from gridcast.plans.incremental import update_clean_demand
from gridcast.plans.intraday import intraday_forecast as intraday_plan
from gridcast.plans.run import ForecastPlan, run_forecast, scheduled_runs
from gridcast.plans.run import rolling_backtest as rolling_backtest_plan
from gridcast.sources.readers import load_inputs, load_stored_accuracy, load_stored_forecasts
from gridcast.sources.sinks import new_job_dir

CFG = RunConfig()
BACKFILL_DAYS = dt.date(2024, 5, 16), dt.date(2024, 5, 29)
STARTS = [dt.datetime(2024, 5, 29, 18, minute, tzinfo=dt.timezone.utc) for minute in (20, 35)]


def _demand(spark, base, cfg=CFG) -> DemandPlan:
    """Demand stages with the trimmed buckets written once to the shared folder.

    Several branches (first complete day, grid values, actuals) start from the
    trimmed buckets; a written copy, one row per state and slot, keeps each
    branch from reading the raw feeds again.
    """
    return DemandPlan(load_inputs(spark, base), cfg, materialize=True)


def _plan(spark, base, cfg=CFG) -> ForecastPlan:
    return ForecastPlan(load_inputs(spark, base), cfg)


# --- registry and routing ---------------------------------------------------


def select_series(spark: SparkSession, base: str) -> DataFrame:
    """States to forecast: one registry row per state in a forecast region."""
    return _demand(spark, base).series


def first_city(spark: SparkSession, base: str) -> DataFrame:
    """Each registry state's weather city and its city, row and region counts."""
    return routing.first_city(load_inputs(spark, base).registry)


def route_demand(spark: SparkSession, base: str) -> DataFrame:
    """Each forecast state's readings from its own region's feed."""
    return _demand(spark, base).routed


# --- demand cleaning ---------------------------------------------------------


def time_slots(spark: SparkSession, base: str) -> DataFrame:
    """Routed readings with bucket, date, time of day and slot."""
    return clean.with_time_slots(_demand(spark, base).routed).select(
        "state", "site_time", "bucket", "date", "time", "tb", "demand"
    )


def valid_readings(spark: SparkSession, base: str) -> DataFrame:
    """Routed readings that are known, numeric, non-negative and not after as-of."""
    return _demand(spark, base).valid


def bucket_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean of each state's valid readings per quarter-hour bucket."""
    return _demand(spark, base).buckets


def series_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact trimming quantiles of each state's bucket means."""
    return _demand(spark, base).quantiles


def quantile_trim(spark: SparkSession, base: str) -> DataFrame:
    """Bucket means strictly between their state's quantiles."""
    return _demand(spark, base).trimmed


def series_bounds(spark: SparkSession, base: str) -> DataFrame:
    """First and last bucket of each state's trimmed series."""
    return clean.series_bounds(_demand(spark, base).trimmed)


def first_complete_day(spark: SparkSession, base: str) -> DataFrame:
    """Each state's first day with every quarter-hour present after trimming."""
    return _demand(spark, base).d0


def daily_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed buckets per state and day, and whether the day is complete."""
    return clean.daily_completeness(_demand(spark, base).trimmed)


def regularize(spark: SparkSession, base: str) -> DataFrame:
    """Each state's trimmed buckets on a regular grid, gaps as NULL rows."""
    return _demand(spark, base).regular


def time_spine(spark: SparkSession, base: str) -> DataFrame:
    """Empty quarter-hour grid per state from its first complete day through as-of."""
    return _demand(spark, base).spine(0)


def interpolate_by_slot(spark: SparkSession, base: str) -> DataFrame:
    """The regular grid filled from the same slot on neighbouring days."""
    from gridcast.operators import fill

    return fill.interpolate_by_slot(_demand(spark, base).regular)


def slot_mean_fill(spark: SparkSession, base: str) -> DataFrame:
    """Slot-interpolated grid with remaining gaps set to the slot mean."""
    from gridcast.operators import fill

    return fill.slot_mean_fill(fill.interpolate_by_slot(_demand(spark, base).regular))


def clean_demand(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free quarter-hour demand per forecast state, first complete day to as-of."""
    return _demand(spark, base).clean


# --- weather -----------------------------------------------------------------


def city_weather(spark: SparkSession, base: str) -> DataFrame:
    """Provider weather rows of each forecast state's city."""
    d = _demand(spark, base)
    return weather.city_weather(d.series, d.inputs.observed, d.inputs.forecast, CFG)


def stitch_weather(spark: SparkSession, base: str) -> DataFrame:
    """Observed history plus forecasts after the last observed date, per state."""
    d = _demand(spark, base)
    rows = weather.city_weather(d.series, d.inputs.observed, d.inputs.forecast, CFG)
    return weather.stitch_weather(rows, CFG.min_temperature)


def align_weather(spark: SparkSession, base: str) -> DataFrame:
    """Stitched weather on each state's grid through two days after as-of."""
    d = _demand(spark, base)
    rows = weather.city_weather(d.series, d.inputs.observed, d.inputs.forecast, CFG)
    return weather.align_weather(weather.stitch_weather(rows, CFG.min_temperature), d.spine(2), d.d0)


def interpolate_linear(spark: SparkSession, base: str) -> DataFrame:
    """Observed weather of every provider and city, filled on a quarter-hour grid."""
    return weather.interpolate_observed(load_inputs(spark, base).observed)


def clean_weather(spark: SparkSession, base: str) -> DataFrame:
    """Gap-filled quarter-hour weather per forecast state through two days after as-of."""
    return _plan(spark, base).clean_weather


# --- features ----------------------------------------------------------------


def join_covariates(spark: SparkSession, base: str) -> DataFrame:
    """Clean weather joined to clean demand, with short demand lags."""
    return features.without_first_day(_plan(spark, base).covariates)


def short_lags(spark: SparkSession, base: str) -> DataFrame:
    """Demand one and two slots earlier on the clean series."""
    return features.short_lags(_demand(spark, base).clean).select(
        "state", "datetime", "demand", "demand_lag1", "demand_lag2"
    )


def seasonal_lag(spark: SparkSession, base: str) -> DataFrame:
    """Demand at the same slot seven days earlier on the clean series."""
    return features.seasonal_lag(_demand(spark, base).clean).select(
        "state", "datetime", "demand", "demand_week"
    )


def horizon_labels(spark: SparkSession, base: str) -> DataFrame:
    """Same-slot demand two and three days ahead on the clean series."""
    return features.horizon_labels(_demand(spark, base).clean).select(
        "state", "datetime", "demand", "label_h2", "label_h3"
    )


def future_covariates(spark: SparkSession, base: str) -> DataFrame:
    """Weather two and three days after each clean weather row."""
    return features.future_covariates(_plan(spark, base).clean_weather)


def supervised_table(spark: SparkSession, base: str) -> DataFrame:
    """Training and scoring rows for the two- and three-day horizons."""
    return features.supervised_series(_plan(spark, base).series, CFG)


# --- models and forecasts ----------------------------------------------------


def _origins_out(o: DataFrame) -> DataFrame:
    return o.select("state", "type", "tb", "horizon", "origin", "target",
                    "last_train_origin", "createTS")


def forecast_origins(spark: SparkSession, base: str) -> DataFrame:
    """Horizon, origin, target and training cut-off per state, run type and slot."""
    return _origins_out(_plan(spark, base).origins())


def expanding_split(spark: SparkSession, base: str) -> DataFrame:
    """Training window size and scoring-row presence per model."""
    p = _plan(spark, base)
    o = p.origins()
    return forecast.expanding_split(o, p.model_inputs(o)).drop("anchor")


def model_inputs(spark: SparkSession, base: str) -> DataFrame:
    """The training and scoring rows each per-slot model receives."""
    p = _plan(spark, base)
    return p.model_inputs(p.origins()).drop("anchor")


def forecast_records(spark: SparkSession, base: str) -> DataFrame:
    """Forecast-table rows of the naive forecast (demand at the origin)."""
    p = _plan(spark, base)
    o = p.origins()
    return p.records(o, forecast.naive_predictions(p.model_inputs(o, scoring_only=True)))


def _with_errors(df: DataFrame, pred: str = "prediction") -> DataFrame:
    ae = abs_error(pred, "demand_A")
    return df.withColumn("AE", ae).withColumn("APE", pct_error(ae, F.col("demand_A")))


def _actuals(p: ForecastPlan, o: DataFrame) -> DataFrame:
    """Clean actual of each origin row's target slot, backtest rows only."""
    from gridcast.functions import date_at_slot

    a = forecast.on_days(p.clean_demand, o.select("target")).select("state", F.col("datetime").alias("ts"), F.col("demand").alias("actual"))
    return (
        o.withColumn("ts", date_at_slot("target", "tb"))
        .join(a, ["state", "ts"], "left")
        .withColumn("demand_A", F.when(F.col("type") == "tested", F.col("actual")))
        .drop("actual", "ts")
    )


def training_mean_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Mean training label of each per-slot model as its forecast."""
    p = _plan(spark, base)
    o = p.origins()
    rows = _actuals(p, o).join(experiments.training_means(p.model_inputs(o)), forecast.MODEL_KEYS, "left")
    return _with_errors(rows).select(
        "state", "type", "tb", "prediction",
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        "demand_A", "AE", "APE",
    )


def seasonal_naive_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Clean demand at the same slot one week before the target as the forecast."""
    from gridcast.functions import date_at_slot

    p = _plan(spark, base)
    o = p.origins()
    week = forecast.on_days(p.clean_demand, o.select(F.date_sub("target", 7))).select("state", F.col("datetime").alias("wts"), F.col("demand").alias("prediction"))
    rows = _actuals(p, o).withColumn(
        "wts", date_at_slot(F.date_sub("target", 7), "tb")
    ).join(week, ["state", "wts"], "left")
    return _with_errors(rows).select(
        "state", "type", "tb", "target", "prediction", "demand_A", "AE", "APE"
    )


def grouped_stump(spark: SparkSession, base: str) -> DataFrame:
    """One shrunken stump on the weekly lag per per-slot model, scored on its row."""
    p = _plan(spark, base)
    fit = p.predictions(p.origins(), mode="stump", features=("demand_week",))
    return fit.filter("status <> 'no data'").select("state", "type", "tb", "threshold", "base", "prediction")


def grouped_forecast(spark: SparkSession, base: str) -> DataFrame:
    """One boosted-tree model per state, run type and slot, scored on its target slot."""
    p = _plan(spark, base)
    return p.predictions(p.origins()).filter("status <> 'no data'").select(
        "state", "type", "tb", "horizon", "n_train", "prediction"
    )


def intraday_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The rest of the current day for every forecast state, from the readings up to now."""
    p = _plan(spark, base)
    return intraday_plan(p.clean_demand, p.clean_weather, CFG)


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """How much each of the ten model features adds to the forecasts of each state."""
    p = _plan(spark, base)
    return forecast.feature_importance(p.series, p.origins(), CFG.boost, cfg=CFG)


def forecast_run(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """The daily job: backtest and live forecasts written with their accuracy.

    ``tables`` is the folder of the tables that grow from run to run; without it they go into a new one.
    """
    return run_forecast(load_inputs(spark, base), CFG, tables or new_job_dir(spark, "forecast_run"))


def backtest_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Backtest rows only: the day before as-of from anchor T-3."""
    p = _plan(spark, base)
    o = p.origins(anchors=[forecast.run_anchors(CFG)[0]])
    return p.records(o, p.predictions(o))


def live_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Live rows only: every slot of two days after as-of."""
    p = _plan(spark, base)
    o = p.origins(anchors=[forecast.run_anchors(CFG)[1]])
    return p.records(o, p.predictions(o))


# --- stored forecast table -----------------------------------------------------


def _stored(spark, base):
    return load_stored_forecasts(spark, base)


def daily_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Rounded daily MAE and MAPE of stored backtest rows per state and run."""
    return forecast.daily_accuracy(_stored(spark, base))


def accuracy_by_slot(spark: SparkSession, base: str) -> DataFrame:
    """Backtest error per state and slot of the day across stored runs."""
    return history.accuracy_by_slot(_stored(spark, base))


def worst_slots(spark: SparkSession, base: str) -> DataFrame:
    """The five stored backtest rows with the largest APE per state."""
    return history.worst_slots(_stored(spark, base), 5)


def latest_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Newest stored live forecast per state and target slot."""
    return history.latest_forecast(_stored(spark, base))


def forecast_bands(spark: SparkSession, base: str) -> DataFrame:
    """Newest stored live forecasts with a likely range from earlier backtests."""
    return history.forecast_bands(_stored(spark, base))


def forecast_history_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Stored forecast table with doubly appended runs collapsed, written and read back."""
    from gridcast.sources.sinks import write_partitioned

    out = new_job_dir(spark, "forecast_history_dedup")
    rows = history.dedup_runs(_stored(spark, base)).withColumn("run_date", F.to_date("createTS"))
    write_partitioned(rows, out, ["run_date"])
    write_partitioned(rows, out, ["run_date"])
    return spark.read.schema(rows.schema).parquet(out).drop("run_date")


def region_forecast_totals(spark: SparkSession, base: str) -> DataFrame:
    """Regional sums of stored forecasts and actuals per run, type and slot."""
    return history.region_forecast_totals(_stored(spark, base))


def forecast_table_audit(spark: SparkSession, base: str) -> DataFrame:
    """Repeated runs, missing slots and inconsistent errors in the forecast table."""
    return history.forecast_table_audit(_stored(spark, base))


def score_live_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Stored live forecasts scored against clean actual demand."""
    return history.score_live(_stored(spark, base), _demand(spark, base).clean)


# --- audits ----------------------------------------------------------------------


def registry_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Registry states with several rows or a missing region."""
    return audit.registry_conflicts(load_inputs(spark, base).registry)


def _classified(spark, base):
    d = _demand(spark, base)
    return audit.classified_feeds(d.inputs.registry, d.series, d.inputs.northern,
                                  d.inputs.western, CFG.as_of)


def feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected demand-feed rows with their reason, written to a quarantine table."""
    from gridcast.sources.sinks import write_partitioned

    rows = audit.feed_quarantine(_classified(spark, base))
    out = new_job_dir(spark, "feed_quarantine")
    write_partitioned(rows, out, ["feed", "reason"])
    return spark.read.schema(rows.schema).parquet(out).select("feed", "state", "site_time", "value", "reason")


def feed_routing_audit(spark: SparkSession, base: str) -> DataFrame:
    """How each feed's state spellings relate to the registry."""
    return audit.feed_routing_audit(_classified(spark, base))


def series_profile(spark: SparkSession, base: str) -> DataFrame:
    """Reading, reject, bucket and imputation counts per forecast state."""
    return audit.series_profile(_demand(spark, base))


def weather_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Weather instants reported more than once per provider and city."""
    i = load_inputs(spark, base)
    return audit.weather_duplicates(i.observed, i.forecast)


def weather_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Daily usable, off-grid and rejected observed weather per provider and city."""
    return audit.weather_coverage(load_inputs(spark, base).observed)


def outage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Maximal runs of empty quarter-hours in each state's regular grid."""
    return audit.outage_gaps(_demand(spark, base).regular)


def imputation_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of filled values per state and date of the clean series."""
    return analytics.imputation_share(_demand(spark, base).clean)


def weather_gap_hours(spark: SparkSession, base: str) -> DataFrame:
    """Hours of clean weather per state and day that are observed, forecast, bridged, carried or empty."""
    d = _demand(spark, base)
    rows = weather.city_weather(d.series, d.inputs.observed, d.inputs.forecast, CFG)
    return weather.gap_hours(rows, d.d0, CFG)


def unusual_days(spark: SparkSession, base: str) -> DataFrame:
    """How far each state's demand departed from the same weekday in the weeks around, per day."""
    return analytics.unusual_days(_demand(spark, base).clean)


def live_vs_backtest(spark: SparkSession, base: str) -> DataFrame:
    """How much worse live forecasts do than backtests of the same slots, per state and day."""
    return history.live_vs_backtest(load_stored_forecasts(spark, base))


def hidden_forecast_days(spark: SparkSession, base: str) -> DataFrame:
    """Provider forecasts hidden by a partly observed last day, per state."""
    d = _demand(spark, base)
    return audit.hidden_forecast_days(d.series, d.inputs.observed, d.inputs.forecast, CFG.provider)


def weather_forecast_skill(spark: SparkSession, base: str) -> DataFrame:
    """Forecast temperature error against observations per provider, city and date."""
    i = load_inputs(spark, base)
    return audit.weather_forecast_skill(i.observed, i.forecast)


# --- demand analytics ------------------------------------------------------------


def daily_peak(spark: SparkSession, base: str) -> DataFrame:
    """Daily peak (with slot), minimum and mean of clean demand per state."""
    return analytics.daily_peak(_demand(spark, base).clean)


def daily_energy(spark: SparkSession, base: str) -> DataFrame:
    """Daily energy per state and the part resting on filled values."""
    return analytics.daily_energy(_demand(spark, base).clean)


def weekday_slot_profile(spark: SparkSession, base: str) -> DataFrame:
    """Measured demand profile per state, weekday and slot."""
    return analytics.weekday_slot_profile(_demand(spark, base).clean)


def temperature_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    """Linear fit of clean demand on clean temperature per state."""
    p = _plan(spark, base)
    return analytics.temperature_sensitivity(p.weather_and_demand)


def regional_demand(spark: SparkSession, base: str) -> DataFrame:
    """Total clean demand per grid region and quarter hour."""
    d = _demand(spark, base)
    return analytics.regional_demand(d.clean, d.series)


def demand_ramp_rates(spark: SparkSession, base: str) -> DataFrame:
    """Largest quarter-hour rises and falls of clean demand per state and day."""
    return analytics.demand_ramp_rates(_demand(spark, base).clean)


# --- approximate quantiles -------------------------------------------------------


def approx_series_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based trimming quantiles of each state's bucket means."""
    return clean.approx_series_quantiles(_demand(spark, base).buckets)


def approx_quantile_trim(spark: SparkSession, base: str) -> DataFrame:
    """Bucket means trimmed with sketch-based quantiles."""
    return clean.trim_to_quantiles(_demand(spark, base).buckets, accuracy=100_000)


def demand_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid readings per state and month."""
    v = _demand(spark, base).valid
    q = F.percentile_approx("demand", [0.5, 0.9, 0.99], 10_000)
    return v.groupBy("state", F.trunc("site_time", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"), q.alias("q")
    ).select("state", "month", "n_readings", F.col("q")[0].alias("p50"),
             F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# --- sinks and stored tables -----------------------------------------------------


def forecast_sink(spark: SparkSession, base: str) -> DataFrame:
    """The stored forecast table after its newest run is written again (twice)."""
    return landing.rewrite_run(_stored(spark, base), new_job_dir(spark, "forecast_sink"))


def accuracy_sink(spark: SparkSession, base: str) -> DataFrame:
    """Daily backtest accuracy written twice to the accuracy table; reruns replace."""
    return landing.write_accuracy(_stored(spark, base), new_job_dir(spark, "accuracy_sink"))


def land_demand_readings(spark: SparkSession, base: str) -> DataFrame:
    """Both raw demand feeds landed into one table partitioned by day."""
    i = load_inputs(spark, base)
    return landing.land_demand(i.northern, i.western, new_job_dir(spark, "land_demand_readings"))


def land_weather(spark: SparkSession, base: str) -> DataFrame:
    """Observed and forecast weather landed with kind and instant, partitioned by day."""
    i = load_inputs(spark, base)
    return landing.land_weather(i.observed, i.forecast, new_job_dir(spark, "land_weather"))


def incremental_clean_demand(spark: SparkSession, base: str) -> DataFrame:
    """A stored clean series built as of the previous run day, then updated with one day's new readings."""
    prev = CFG.with_(as_of=dt.datetime(2024, 5, 29, 14, 7))
    inputs = load_inputs(spark, base)
    path = new_job_dir(spark, "incremental_clean_demand")
    before, now = DemandPlan(inputs, prev), DemandPlan(inputs, CFG)
    update_clean_demand(before, before.valid, path)
    return update_clean_demand(now, now.valid.filter(F.col("site_time") > ts_literal(prev.as_of)), path)


# --- model evaluation ------------------------------------------------------------


def rolling_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Daily backtest accuracy for every anchor from 2024-05-01 to three days before as-of."""
    return rolling_backtest_plan(load_inputs(spark, base), CFG)


def model_vs_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Backtest MAE of the boosted model against the two baselines, per state."""
    return experiments.model_vs_baseline(_plan(spark, base))


def boosting_rounds_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Backtest MAE per state for 1, 5, 10, 20, 50 and 100 boosting rounds."""
    return experiments.rounds_sweep(_plan(spark, base))


def temperature_scenario_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Live forecast with provider temperature forecasts raised by two degrees."""
    return experiments.temperature_scenario(load_inputs(spark, base), CFG, 2.0)


def many_models_at_scale(spark: SparkSession, base: str) -> DataFrame:
    """Every per-state, per-slot model of both runs, with a status per model.

    A model that fails reports its error in ``status`` and a NULL prediction;
    the other models are unaffected.
    """
    p = _plan(spark, base)
    return p.predictions(p.origins()).select(
        "state", "type", "tb", "horizon", "n_train", "prediction", "status")


def _backfilled(spark, base, name, tables):
    return backfill(load_inputs(spark, base), CFG, tables or new_job_dir(spark, name), *BACKFILL_DAYS)


def forecast_backfill(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """The daily job rerun as of each run day from 2024-05-16 to 2024-05-29.

    With the same folder ``tables`` as a run that was stopped, it goes on at the first unfinished day.
    """
    rows = _backfilled(spark, base, "forecast_backfill", tables).read("forecasts", schemas.RUN_FORECASTS)
    return rows.select(F.to_date("createTS").alias("run_date"), "*")


def backfill_accuracy(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """Daily accuracy rows of every run day of the backfill."""
    return _backfilled(spark, base, "backfill_accuracy", tables).read("accuracy", schemas.ACCURACY)


def scheduled_forecast_runs(spark: SparkSession, base: str, tables: str | None = None) -> DataFrame:
    """The forecast table after runs shortly before and after midnight, local time.

    ``tables`` is the lasting folder of the forecast and accuracy tables.
    """
    inputs = load_inputs(spark, base)
    store = scheduled_runs(inputs, _stored(spark, base), load_stored_accuracy(spark, base), STARTS,
                           tables or new_job_dir(spark, "scheduled_forecast_runs"))
    return store.read("forecasts", schemas.FORECASTS)
