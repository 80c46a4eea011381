"""Model evaluation jobs: baselines, round sweeps, what-if weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import RunConfig
from gridcast.functions import date_at_slot
from gridcast.plans import forecast
from gridcast.plans.run import ForecastPlan
from gridcast.sources.readers import Inputs


def with_actuals(plan: ForecastPlan, origins: DataFrame) -> DataFrame:
    """Origins with the clean actual of their target slot (backtest rows only)."""
    a = forecast.on_days(plan.clean_demand, origins.select("target")).select("state", F.col("datetime").alias("ts"), F.col("demand").alias("actual"))
    return (
        origins.withColumn("ts", date_at_slot("target", "tb", plan.cfg.slot_minutes))
        .join(a, ["state", "ts"], "left")
        .withColumn("demand_A", F.when(F.col("type") == "tested", F.col("actual")))
        .drop("actual")
    )


def training_means(inputs: DataFrame) -> DataFrame:
    return inputs.filter(~F.col("is_test")).groupBy(*forecast.MODEL_KEYS).agg(
        F.avg("label").alias("prediction"), F.count(F.lit(1)).alias("n_train"))


def seasonal_naive(plan: ForecastPlan, origins: DataFrame) -> DataFrame:
    week = forecast.on_days(plan.clean_demand, origins.select(F.date_sub("target", 7))).select("state", F.col("datetime").alias("wts"),
                                    F.col("demand").alias("prediction"))
    return origins.withColumn(
        "wts", date_at_slot(F.date_sub("target", 7), "tb", plan.cfg.slot_minutes)
    ).join(week, ["state", "wts"], "left").select(*forecast.MODEL_KEYS, "prediction")


def model_vs_baseline(plan: ForecastPlan) -> DataFrame:
    """Backtest MAE of the boosted model and of the two baselines, per state."""
    o = plan.origins(anchors=[forecast.run_anchors(plan.cfg)[0]])
    base = with_actuals(plan, o).select(*forecast.MODEL_KEYS, "demand_A")
    preds = [
        ("model", plan.predictions(o)),
        ("mean", training_means(plan.model_inputs(o))),
        ("naive", seasonal_naive(plan, o)),
    ]
    rows = base
    for name, p in preds:
        rows = rows.join(p.select(*forecast.MODEL_KEYS, F.col("prediction").alias(f"p_{name}")),
                         forecast.MODEL_KEYS, "left")
    err = {n: F.abs(F.col(f"p_{n}") - F.col("demand_A")) for n, _ in preds}
    all_present = F.col("demand_A").isNotNull()
    for n, _ in preds:
        all_present = all_present & F.col(f"p_{n}").isNotNull()
    return rows.groupBy("state").agg(
        *[F.avg(err[n]).alias(f"mae_{n}") for n, _ in preds],
        F.sum(all_present.cast("long")).alias("n_slots"),
    )


def rounds_sweep(plan: ForecastPlan, rounds=(1, 5, 10, 20, 50, 100)) -> DataFrame:
    """Backtest MAE per state as the number of boosting rounds grows.

    One fit per model grows the largest round count and records the
    prediction after each smaller count on the way.
    """
    o = plan.origins(anchors=[forecast.run_anchors(plan.cfg)[0]])
    preds = plan.predictions(o, rounds_list=list(rounds))
    rows = with_actuals(plan, o).select(*forecast.MODEL_KEYS, "demand_A").join(
        preds.select(*forecast.MODEL_KEYS, "rounds", "prediction"), forecast.MODEL_KEYS)
    return rows.groupBy("state", "rounds").agg(
        F.avg(F.abs(F.col("prediction") - F.col("demand_A"))).alias("mae"))


def shifted_forecasts(inputs: Inputs, delta: float) -> Inputs:
    """The same inputs with every provider temperature forecast shifted by ``delta``."""
    fc = inputs.forecast.withColumn("temperature", F.col("temperature") + F.lit(delta))
    return Inputs(inputs.registry, inputs.northern, inputs.western, inputs.observed, fc)


def temperature_scenario(inputs: Inputs, cfg: RunConfig, delta: float = 2.0) -> DataFrame:
    """Live forecast with the provider's temperature forecasts shifted, next to the base one.

    Both rest on the same demand, which is cleaned once.
    """
    live = [forecast.run_anchors(cfg)[1]]
    base, scenario = ForecastPlan(inputs, cfg), ForecastPlan(shifted_forecasts(inputs, delta), cfg)
    scenario.demand = base.demand
    out = []
    for name, p in (("base_demand", base), ("scenario_demand", scenario)):
        o = p.origins(anchors=live)
        out.append(p.records(o, p.predictions(o)).select(
            "state", "time_block", "datetime", F.col("demand").alias(name)))
    return out[0].join(out[1], ["state", "time_block", "datetime"], "full_outer").select(
        "state", "time_block", "datetime", "base_demand", "scenario_demand",
        (F.col("scenario_demand") - F.col("base_demand")).alias("difference"),
    )
