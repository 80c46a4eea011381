"""Lag, lead and label features on the dense per-state grid.

The grid is unique on (state, datetime) and has no holes, so a row offset
within (state) ordered by time is a slot offset, and a row offset within
(state, tb) ordered by date is a day offset. Both windows cluster by state,
so Spark plans one exchange for all of them.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import WEATHER_COLUMNS, RunConfig
from gridcast.functions import date_literal, ship_by_value
from gridcast.operators.fill import column_values, fill_series


def _by_time(keys=("state",)):
    return Window.partitionBy(*keys).orderBy("datetime")


def _by_slot(keys=("state",)):
    return Window.partitionBy(*keys, "tb").orderBy("date")


def short_lags(df: DataFrame, column: str = "demand", lags=(1, 2), keys=("state",)) -> DataFrame:
    w = _by_time(keys)
    for n in lags:
        df = df.withColumn(f"{column}_lag{n}", F.lag(column, n).over(w))
    return df


def seasonal_lag(df: DataFrame, column: str = "demand", days: int = 7, keys=("state",),
                 name: str = "demand_week") -> DataFrame:
    return df.withColumn(name, F.lag(column, days).over(_by_slot(keys)))


def horizon_labels(df: DataFrame, column: str = "demand", horizons=(2, 3), keys=("state",)) -> DataFrame:
    w = _by_slot(keys)
    for h in horizons:
        df = df.withColumn(f"label_h{h}", F.lead(column, h).over(w))
    return df


def future_covariates(weather: DataFrame, horizons=(2, 3), keys=("state",)) -> DataFrame:
    """Weather h days after each grid row, one row per row and horizon."""
    w = _by_slot(keys)
    structs = [
        F.struct(
            F.lit(h).alias("horizon"),
            *[F.lead(c, h).over(w).alias(c) for c in WEATHER_COLUMNS],
        )
        for h in horizons
    ]
    per_h = weather.select(*keys, "datetime", F.array(*structs).alias("per_h"))
    return per_h.select(*keys, "datetime", F.inline("per_h")).select(
        *keys, "horizon", "datetime", *WEATHER_COLUMNS
    )


def covariate_grid(weather: DataFrame, demand: DataFrame) -> DataFrame:
    """Clean weather rows (the left side) with clean demand and its short lags."""
    d = demand.select("state", "datetime", "demand")
    return short_lags(weather.join(d, ["state", "datetime"], "left"))


def without_first_day(g: DataFrame) -> DataFrame:
    """The covariate grid without each state's first day."""
    first = F.min("date").over(Window.partitionBy("state"))
    return g.withColumn("__d0", first).filter(F.col("date") > F.col("__d0")).drop("__d0")


def supervised_table(grid_rows: DataFrame, cfg: RunConfig) -> DataFrame:
    """Training and scoring rows for every horizon from the covariate grid.

    One row per state, horizon and origin slot with d0 + warm-up <= date <= T:
    demand and its lags at the origin, the same slot seven days earlier, the
    label h days ahead and the weather at the target. All leads come from one
    window pass; the horizons are then unrolled with ``inline``.
    """
    w = _by_slot()
    horizons = cfg.horizons
    structs = [
        F.struct(
            F.lit(h).alias("horizon"),
            *[F.lead(c, h).over(w).alias(c) for c in WEATHER_COLUMNS],
            F.lead("demand", h).over(w).alias("label"),
        )
        for h in horizons
    ]
    d0 = F.min("date").over(Window.partitionBy("state", "tb"))
    rows = grid_rows.select(
        "state", "date", "tb", "demand", "demand_lag1", "demand_lag2",
        F.lag("demand", 7).over(w).alias("demand_week"),
        d0.alias("d0"),
        F.array(*structs).alias("per_h"),
    ).filter(
        (F.col("date") >= F.date_add("d0", cfg.warmup_days))
        & (F.col("date") <= date_literal(cfg.today))
    )
    return rows.select(
        "state", F.inline("per_h"), "date", "tb", "demand", "demand_lag1", "demand_lag2",
        "demand_week",
    ).select(
        "state", "horizon", "date", "tb", *WEATHER_COLUMNS,
        "demand", "demand_lag1", "demand_lag2", "demand_week", "label",
    )


SUPERVISED_SCHEMA = ", ".join(["state string, horizon int, date date, tb int", *[
    f"{c} double" for c in (*WEATHER_COLUMNS, "demand", "demand_lag1", "demand_lag2", "demand_week", "label")]])


NO_ROWS = pa.schema([("state", pa.string()), ("horizon", pa.int32()), ("date", pa.date32()), ("tb", pa.int32()), *[
    (c, pa.float64()) for c in (*WEATHER_COLUMNS, "demand", "demand_lag1", "demand_lag2", "demand_week", "label")]]).empty_table()


def marked(series: DataFrame) -> DataFrame:
    """What supervised rows are made from. A table without ``__grid`` is a grid whose weather may have gaps."""
    rows = series if "__grid" in series.columns else series.withColumn("__grid", F.lit(True))
    return rows.select("state", "datetime", "__grid", *WEATHER_COLUMNS, "demand")


def on_grid(series: pa.Table, slot_minutes: int) -> tuple[np.ndarray, dict[str, tuple[np.ndarray, np.ndarray]]]:
    """One state's slots since 1970 and its measures on them, each with which values are known.

    Rows of the grid are marked by ``__grid`` and carry demand. A slot's weather is the mean of all rows at
    exactly its start, as in ``align_to_grid``; other weather rows are left out.
    """
    grid = series["__grid"].fill_null(False).to_numpy()
    slots, past = np.divmod(series["datetime"].cast(pa.timestamp("us")).cast(pa.int64()).to_numpy(), slot_minutes * 60_000_000)
    if not grid.any():
        return slots[:0], {}
    first, last = slots[grid].min(), slots[grid].max()
    inside, at, size = (past == 0) & (slots >= first) & (slots <= last), slots - first, int(last - first) + 1
    columns = {}
    for name in (*WEATHER_COLUMNS, "demand"):
        values, known = column_values(series, name)
        known = known & (grid if name == "demand" else inside)
        count = np.bincount(at[known], minlength=size)
        columns[name] = np.bincount(at[known], values[known], size) / np.maximum(count, 1), count > 0
    return np.arange(first, last + 1), columns


def series_rows(series: pa.Table, cfg: RunConfig) -> pa.Table:
    """The rows of ``supervised_table`` for one state's grid and weather rows."""
    slots, columns = on_grid(series, cfg.slot_minutes)
    if not len(slots):
        return NO_ROWS
    day, tb = slots // cfg.slots_per_day, (slots % cfg.slots_per_day + 1).astype(np.int32)
    for name in WEATHER_COLUMNS:
        columns[name] = fill_series(*columns[name], slots * (cfg.slot_minutes * 60))
    rows = np.flatnonzero((day >= day[0] + cfg.warmup_days) & (day <= (cfg.today - dt.date(1970, 1, 1)).days))

    def moved(name: str, slots: int) -> pa.Array:
        """A column so many slots later; a whole day is ``slots_per_day`` rows, as the grid has no holes."""
        values, known = columns[name]
        at = rows + slots
        inside = (at >= 0) & (at < len(day))
        at = np.where(inside, at, 0)
        return pa.array(values[at], pa.float64(), mask=~(known[at] & inside))

    per_day, parts = cfg.slots_per_day, []
    for h in cfg.horizons:
        parts.append(pa.table({
            "state": pa.repeat(series["state"][0].as_py(), len(rows)), "horizon": pa.array(np.full(len(rows), h, np.int32)),
            "date": pa.array(day[rows].astype(np.int32)).cast(pa.date32()), "tb": pa.array(tb[rows], pa.int32()),
            **{c: moved(c, h * per_day) for c in WEATHER_COLUMNS},
            "demand": moved("demand", 0), "demand_lag1": moved("demand", -1), "demand_lag2": moved("demand", -2),
            "demand_week": moved("demand", -7 * per_day), "label": moved("demand", h * per_day)}))
    return pa.concat_tables(parts)


def supervised_series(series: DataFrame, cfg: RunConfig) -> DataFrame:
    """``supervised_table`` of grids and weather rows, put together and filled one state after the other.

    No window sorts the rows again for each step.
    The result isn't known to be dealt out by state any more, so it suits tables that are written, not joined.
    """
    ship_by_value()
    return marked(series).groupBy("state").applyInArrow(lambda rows: series_rows(rows, cfg), SUPERVISED_SCHEMA)
