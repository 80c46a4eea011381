"""Demand analytics on the clean series: daily shape, energy, profiles, ramps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_peak(clean: DataFrame) -> DataFrame:
    """Peak (with its slot), minimum and mean demand per state and day."""
    peak = F.max(F.struct(F.col("demand"), (-F.col("tb")).alias("neg_tb"), "datetime", "imputed"))
    return clean.filter(F.col("demand").isNotNull()).groupBy("state", "date").agg(
        peak.alias("p"),
        F.min("demand").alias("min_demand"),
        F.avg("demand").alias("mean_demand"),
        F.count(F.lit(1)).alias("n_slots"),
    ).select(
        "state", "date", F.col("p.demand").alias("peak_demand"),
        (-F.col("p.neg_tb")).cast("int").alias("peak_tb"),
        F.col("p.datetime").alias("peak_time"), F.col("p.imputed").alias("peak_imputed"),
        "min_demand", "mean_demand", "n_slots",
    )


def daily_energy(clean: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Energy (MWh) per state and day, and the part resting on filled values."""
    hours = slot_minutes / 60.0
    return clean.groupBy("state", "date").agg(
        (F.sum("demand") * hours).alias("energy_mwh"),
        (F.coalesce(F.sum(F.when(F.col("imputed"), F.col("demand"))), F.lit(0.0)) * hours).alias("imputed_mwh"),
        F.count(F.lit(1)).alias("n_slots"),
    )


def weekday_slot_profile(clean: DataFrame) -> DataFrame:
    """Mean, min and max measured demand per state, ISO weekday and slot."""
    weekday = ((F.dayofweek("date") + 5) % 7 + 1).cast("int")
    return clean.filter(~F.col("imputed")).groupBy("state", weekday.alias("weekday"), "tb").agg(
        F.avg("demand").alias("mean_demand"),
        F.min("demand").alias("min_demand"),
        F.max("demand").alias("max_demand"),
        F.count(F.lit(1)).alias("n_days"),
    )


def temperature_sensitivity(series: DataFrame) -> DataFrame:
    """Least-squares slope, intercept and correlation of demand on temperature.

    ``series`` has both on each state's grid. Population moments come from one
    aggregate per state, over the slots that have both.
    """
    both = F.col("demand").isNotNull() & F.col("temperature").isNotNull()
    agg = series.select("state", *[F.when(both, F.col(c)).alias(c) for c in ("demand", "temperature")]).groupBy("state").agg(
        F.count("demand").alias("n_pairs"),
        F.covar_pop("temperature", "demand").alias("cov"),
        F.var_pop("temperature").alias("vt"),
        F.var_pop("demand").alias("vd"),
        F.avg("temperature").alias("mt"),
        F.avg("demand").alias("md"),
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("vt") > 0) & (F.col("vd") > 0)
    slope = F.when(ok, F.col("cov") / F.col("vt"))
    return agg.select(
        "state", "n_pairs",
        slope.alias("slope"),
        F.when(ok, F.col("md") - slope * F.col("mt")).alias("intercept"),
        F.when(ok, F.col("cov") / (F.sqrt("vt") * F.sqrt("vd"))).alias("correlation"),
    )


def regional_demand(clean: DataFrame, series: DataFrame) -> DataFrame:
    """Total clean demand per grid region and slot, with contributing states."""
    return clean.join(series.select("state", "region"), "state").groupBy("region", "datetime").agg(
        F.sum("demand").alias("total_demand"),
        F.count(F.lit(1)).alias("n_states"),
        F.sum(F.col("imputed").cast("long")).alias("n_imputed"),
    )


def demand_ramp_rates(clean: DataFrame) -> DataFrame:
    """Largest up and down slot-to-slot change per state and day, with their slots."""
    w = Window.partitionBy("state").orderBy("datetime")
    prev_ts = F.lag("datetime").over(w)
    ramp = F.col("demand") - F.lag("demand").over(w)
    rows = clean.select("state", "date", "tb", "datetime", prev_ts.alias("prev_ts"), ramp.alias("ramp"))
    rows = rows.filter(F.col("ramp").isNotNull())
    return rows.groupBy("state", "date").agg(
        F.count(F.lit(1)).alias("n_ramps"),
        F.max(F.struct(F.col("ramp"), (-F.col("tb")).alias("neg_tb"))).alias("up"),
        F.min(F.struct(F.col("ramp"), F.col("tb"))).alias("down"),
        F.avg(F.abs("ramp")).alias("mean_abs_ramp"),
    ).select(
        "state", "date", "n_ramps",
        F.col("up.ramp").alias("max_ramp_up"), (-F.col("up.neg_tb")).cast("int").alias("up_tb"),
        F.col("down.ramp").alias("max_ramp_down"), F.col("down.tb").cast("int").alias("down_tb"),
        "mean_abs_ramp",
    )


def imputation_share(clean: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Share of filled values per state and date."""
    per_day = 1440 // slot_minutes
    return clean.groupBy("state", "date").agg(
        F.sum(F.col("imputed").cast("long")).alias("n_imputed")
    ).withColumn("share", F.col("n_imputed") / F.lit(per_day))


def unusual_days(clean: DataFrame, weeks=(-2, -1, 1, 2)) -> DataFrame:
    """How far a day's measured demand departs from the same weekday in the weeks around.

    ``level`` compares the day's energy with the usual one, ``shape`` is the share of
    it used at other times than usual. The usual demand of a slot is the median
    of its measured values in ``weeks``; slots without any are left out.
    """
    measured = F.when(~F.col("imputed"), F.col("demand"))
    days = Window.partitionBy("state", "tb").orderBy("date")  # the grid has every day
    near = F.array_sort(F.array_compact(F.array(*[F.lead(measured, 7 * w).over(days) for w in weeks])))
    rows = clean.select("state", "date", measured.alias("demand"), near.alias("near")).filter("demand is not null and size(near) > 0")
    usual = (F.expr("near[(size(near) - 1) div 2]") + F.expr("near[size(near) div 2]")) / 2
    sums = rows.select("state", "date", "demand", usual.alias("usual")).groupBy("state", "date").agg(
        F.count(F.lit(1)).alias("n_slots"), F.sum("demand").alias("demand_sum"), F.sum("usual").alias("usual_sum"),
        F.collect_list(F.struct("demand", "usual")).alias("slots"))
    moved = F.aggregate("slots", F.lit(0.0), lambda total, s: total + F.abs(
        s["demand"] / F.col("demand_sum") - s["usual"] / F.col("usual_sum")))
    some = F.col("usual_sum") != 0
    return sums.select(
        "state", "date", "n_slots", "demand_sum", "usual_sum",
        F.when(some, F.col("demand_sum") / F.col("usual_sum") - 1).alias("level"),
        F.when(some & (F.col("demand_sum") != 0), moved / 2).alias("shape"))
