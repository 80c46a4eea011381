"""Analytics over the stored forecast table (rows appended by earlier runs)."""

from __future__ import annotations

from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import abs_error, pct_error, round3


def tested(stored: DataFrame) -> DataFrame:
    return stored.filter(F.col("type") == "tested")


def accuracy_by_slot(stored: DataFrame) -> DataFrame:
    """Mean AE and APE of backtest rows per state and slot across all runs."""
    return tested(stored).groupBy("state", "time_block").agg(
        F.avg("AE").alias("MAE"),
        F.avg("APE").alias("MAPE"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("createTS").alias("n_runs"),
    )


def worst_slots(stored: DataFrame, k: int = 5) -> DataFrame:
    """The k backtest rows with the largest APE per state, ranked.

    A ranking window per state keeps only k rows per state after a sort that
    Spark spills as needed; nothing is collected.
    """
    w = Window.partitionBy("state").orderBy(
        F.col("APE").desc(), F.col("datetime").asc(), F.col("createTS").desc(),
        F.col("demand").asc_nulls_first(),
    )
    return (
        tested(stored).filter(F.col("APE").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("state", F.col("rank").cast("int").alias("rank"), "datetime", "time_block",
                "createTS", "demand", "demand_A", "AE", "APE")
    )


def latest_forecast(stored: DataFrame) -> DataFrame:
    """Per state and target slot, the live forecast of the newest run covering it.

    The newest run's rows are found by an aggregate on (state, datetime) over
    (createTS, demand) pairs, never by a sort of a whole state.
    """
    live = stored.filter(F.col("type") == "live")
    newest = live.groupBy("state", "datetime").agg(F.max("createTS").alias("createTS"))
    return (
        live.join(newest, ["state", "datetime", "createTS"])
        .groupBy("state", "datetime", "createTS")
        .agg(
            F.min("time_block").alias("time_block"),
            F.avg("demand").alias("demand"),
            F.count(F.lit(1)).alias("n_versions"),
        )
        .select("state", "datetime", "time_block", "createTS", "demand", "n_versions")
    )


def forecast_bands(stored: DataFrame, probabilities=(0.1, 0.5, 0.9)) -> DataFrame:
    """Latest live forecasts with a likely range, from how far earlier backtests missed.

    The history of a forecast are backtests of its state and slot that were made
    no later than it. Its range is the forecast times quantiles of actual to
    predicted demand in that history; NULL without history or forecast. Rows of a state and slot
    pass once in the order of their run: backtests join a sorted list, and each
    forecast reads its quantiles from the list as it is then.
    """
    unknown = lambda c: F.col(c).isNull() | F.isnan(c)
    past = tested(stored).filter(~unknown("demand") & ~unknown("demand_A") & (F.col("demand") > 0)).select(
        "state", "time_block", "createTS", (F.col("demand_A") / F.col("demand")).alias("ratio"),
        F.lit(None).cast("timestamp_ntz").alias("datetime"), F.lit(None).cast("double").alias("forecast"))
    live = latest_forecast(stored).select(
        "state", "time_block", "createTS", F.lit(None).cast("double").alias("ratio"), "datetime", F.col("demand").alias("forecast"))

    def bands(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, slot in rows.assign(is_live=rows["datetime"].notna()).sort_values(["createTS", "is_live"]).groupby("time_block"):
            ratios: list[float] = []
            for row in slot.itertuples(index=False):
                if not row.is_live:
                    insort(ratios, row.ratio)
                    continue
                limits = [None] * len(probabilities)
                if ratios and not pd.isna(row.forecast):
                    at = np.array(probabilities) * (len(ratios) - 1)
                    below, above = (np.array([ratios[int(i)] for i in f(at)]) for f in (np.floor, np.ceil))
                    limits = row.forecast * (below + (above - below) * (at % 1))
                out.append((row.state, row.datetime, row.time_block, row.createTS, row.forecast, len(ratios), *limits))
        return pd.DataFrame(out, columns=["state", "datetime", "time_block", "createTS", "forecast", "n_history", "low", "middle", "high"])

    return past.unionByName(live).groupBy("state").applyInPandas(
        bands, "state string, datetime timestamp_ntz, time_block int, createTS timestamp_ntz, forecast double, "
        "n_history long, low double, middle double, high double")


def dedup_runs(stored: DataFrame) -> DataFrame:
    """One row per state, run, type and slot; a run appended twice keeps one copy.

    The kept prediction is the smallest demand of the group (with its AE and
    APE), a deterministic choice among copies the table does not order.
    """
    return stored.groupBy("state", "createTS", "type", "time_block").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("datetime").alias("datetime"),
        F.min("date").alias("date"),
        F.min("time").alias("time"),
        F.min(F.struct(
            F.col("demand").isNull().alias("n"), "demand", "AE", "APE")).alias("pick"),
        F.min("demand_A").alias("demand_A"),
        F.min("region").alias("region"),
        F.min("region_id").alias("region_id"),
    ).select(
        "state", "createTS", "type", "time_block", "datetime", "date", "time",
        F.col("pick.demand").alias("demand"), "demand_A",
        F.col("pick.AE").alias("AE"), F.col("pick.APE").alias("APE"),
        "region", "region_id", "n_copies",
    )


def region_forecast_totals(stored: DataFrame) -> DataFrame:
    """Regional sums of state forecasts and actuals per run, type and slot."""
    per_state = stored.groupBy("region", "createTS", "type", "datetime", "state").agg(
        F.avg("demand").alias("forecast"),
        F.min("demand_A").alias("actual"),
        F.min("time_block").alias("time_block"),
    )
    agg = per_state.groupBy("region", "createTS", "type", "datetime").agg(
        F.min("time_block").alias("time_block"),
        F.count(F.lit(1)).alias("n_states"),
        F.sum("forecast").alias("total_forecast"),
        F.sum("actual").alias("sum_actual"),
        F.count("actual").alias("n_actual"),
    )
    total_actual = F.when(F.col("n_actual") == F.col("n_states"), F.col("sum_actual"))
    return agg.withColumn("total_actual", total_actual).select(
        "region", "createTS", "type", "datetime", "time_block", "n_states",
        "total_forecast", "total_actual",
        F.when(F.col("total_actual") != 0,
               F.abs(F.col("total_forecast") - F.col("total_actual")) / F.col("total_actual") * 100
               ).alias("ape"),
    )


def forecast_table_audit(stored: DataFrame) -> DataFrame:
    """Per run: rows, distinct slots, copies and rows whose errors disagree."""
    ae = round3(F.abs(F.col("demand") - F.col("demand_A")))
    ape = round3(F.col("AE") / F.col("demand_A") * 100)
    def far(a, b):
        return ~F.coalesce(F.abs(a - b) <= 0.0005, a.isNull() & b.isNull())

    ape_bad = F.when(F.col("demand_A") == 0, F.col("APE").isNotNull()).otherwise(far(F.col("APE"), ape))
    bad = F.col("demand_A").isNotNull() & (far(F.col("AE"), ae) | ape_bad)
    return stored.groupBy("state", "createTS", "type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("time_block").alias("n_slots"),
        F.sum(bad.cast("long")).alias("n_bad_error"),
    ).select(
        "state", "createTS", "type", "n_rows", "n_slots",
        (F.col("n_rows") - F.col("n_slots")).alias("n_copies"),
        F.coalesce("n_bad_error", F.lit(0)).cast("long").alias("n_bad_error"),
    )


def score_live(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored live forecasts scored against clean actual demand where it exists."""
    live = stored.filter(F.col("type") == "live").drop("demand_A", "AE", "APE")
    actual = clean.select("state", "datetime", F.col("demand").alias("demand_A"),
                          F.col("imputed").alias("actual_imputed"))
    ae = abs_error("demand", "demand_A")
    return live.join(actual, ["state", "datetime"]).select(
        "state", "createTS", "datetime", "time_block", "demand", "demand_A",
        ae.alias("AE"), pct_error(ae, F.col("demand_A")).alias("APE"), "actual_imputed",
    )


def live_vs_backtest(stored: DataFrame) -> DataFrame:
    """Mean absolute errors of live forecasts and backtests over the same slots, per state and day.

    A slot counts if it has a live forecast, a backtest and an actual; repeats of one are averaged.
    """
    number = lambda c, kind: F.avg(F.when((F.col("type") == kind) & ~F.isnan(c), F.col(c)))
    slots = stored.groupBy("state", "datetime").agg(
        number("demand", "live").alias("live"), number("demand", "tested").alias("tested"),
        number("demand_A", "tested").alias("actual")).dropna(subset=["live", "tested", "actual"])
    return slots.groupBy("state", F.to_date("datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("n_slots"), F.avg(F.abs(F.col("live") - F.col("actual"))).alias("mae_live"),
        F.avg(F.abs(F.col("tested") - F.col("actual"))).alias("mae_tested"),
    ).withColumn("excess", F.col("mae_live") - F.col("mae_tested"))


def forecast_deviation(means: DataFrame, latest: DataFrame) -> DataFrame:
    """Signed difference between the latest live forecast and the measured mean of the same slot."""
    rows = means.select("state", F.col("bucket").alias("datetime"), F.col("demand").alias("actual"), "n_readings").join(
        latest.select("state", "datetime", "createTS", F.col("demand").alias("forecast")), ["state", "datetime"])
    error = F.col("forecast") - F.col("actual")
    return rows.select("state", "datetime", "createTS", "forecast", "actual", "n_readings", error.alias("error"),
                       F.when(F.col("actual") != 0, error / F.col("actual") * 100).alias("error_pct"))
