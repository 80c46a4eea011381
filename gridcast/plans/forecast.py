"""Forecast origins, expanding-window splits, grouped model fits and output rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import FEATURES, WEATHER_COLUMNS, BoostParams, RunConfig
from gridcast.functions import abs_error, date_at_slot, date_literal, pct_error, round3, ship_by_value, ts_literal
from gridcast.operators import boosting
from gridcast.plans.features import NO_ROWS, marked, series_rows

MODEL_KEYS = ["state", "type", "anchor", "tb"]
INPUT_SCHEMA = ", ".join(["state string, type string, anchor date, tb int, horizon int, date date, is_test boolean",
                          *[f"{c} double" for c in (*FEATURES, "label")]])


def run_anchors(cfg: RunConfig) -> list[tuple[str, dt.date]]:
    """The backtest anchor (three days before as-of) and the live anchor (as-of date)."""
    return [("tested", cfg.today - dt.timedelta(days=3)), ("live", cfg.today)]


def forecast_origins(
    states: DataFrame, cfg: RunConfig, anchors=None, as_of_slot: int | None = None
) -> DataFrame:
    """Horizon, origin, target and last training origin per state, run and slot.

    Each anchor predicts the whole day anchor + 2. Slots before the as-of slot
    already have a reading on the anchor day (short horizon); later slots use
    the day before (long horizon). Rows are generated with ``explode``, not a
    join.
    """
    anchors = anchors or run_anchors(cfg)
    tt = as_of_slot or cfg.as_of_slot
    h_short, h_long = cfg.horizons[0], cfg.horizons[-1]
    runs = F.array(*[
        F.struct(F.lit(t).alias("type"), date_literal(a).alias("anchor")) for t, a in anchors
    ])
    rows = states.select("state").distinct().select(
        "state", F.explode(runs).alias("run"),
        F.explode(F.sequence(F.lit(1), F.lit(cfg.slots_per_day))).alias("tb"),
    )
    horizon = F.when(F.col("tb") < tt, F.lit(h_short)).otherwise(F.lit(h_long))
    return (
        rows.select("state", "run.type", "run.anchor", "tb", horizon.alias("horizon"))
        .withColumn("target", F.date_add("anchor", h_short))
        .withColumn("origin", F.date_sub("target", F.col("horizon")))
        .withColumn("last_train_origin", F.date_sub("origin", F.col("horizon")))
        .withColumn("createTS", ts_literal(cfg.create_ts))
    )


def model_inputs(series: DataFrame, origins: DataFrame, cfg: RunConfig, scoring_only: bool = False) -> DataFrame:
    """Each model's training rows (labelled, dated up to the last training origin) and its scoring row.

    A state's supervised rows are made from its demand grid and weather rows and meet its
    origins there, so they are never shuffled. With ``scoring_only``, no training rows are returned.
    """
    ship_by_value()

    def inputs(series: pa.Table, runs: pa.Table) -> pa.Table:
        rows = series_rows(series, cfg) if len(series) else NO_ROWS
        place = lambda table: table["horizon"].to_numpy().astype(np.int64) * 10_000 + table["tb"].to_numpy()
        runs = runs.take(np.argsort(place(runs), kind="stable"))
        first, end = (np.searchsorted(place(runs), place(rows), side) for side in ("left", "right"))
        # Each row once for every origin of its horizon and slot.
        row = np.repeat(np.arange(len(rows)), end - first)
        run = np.arange(len(row)) - np.repeat(np.cumsum(end - first) - end, end - first)
        day = lambda table, name, at: table[name].cast(pa.int32()).to_numpy()[at]
        date = day(rows, "date", row)
        test = date == day(runs, "origin", run)
        train = (date <= day(runs, "last_train_origin", run)) & rows["label"].is_valid().to_numpy()[row]
        kept = np.flatnonzero(test if scoring_only else test | train)
        rows, runs = rows.take(row[kept]), runs.take(run[kept])
        return pa.table({**{c: runs[c] for c in (*MODEL_KEYS, "horizon")}, "date": rows["date"], "is_test": test[kept],
                         **{c: rows[c] for c in (*FEATURES, "label")}})

    # Both tables may come from the same one; the new name keeps their states apart.
    o = origins.select(F.col("state").alias("state"), *MODEL_KEYS[1:], "horizon", "origin", "last_train_origin")
    return marked(series).groupBy("state").cogroup(o.groupBy("state")).applyInArrow(inputs, INPUT_SCHEMA)


def expanding_split(origins: DataFrame, inputs: DataFrame) -> DataFrame:
    """Training window size and bounds, and whether a scoring row exists, per model."""
    train_date = F.when(~F.col("is_test"), F.col("date"))
    agg = inputs.groupBy(*MODEL_KEYS).agg(
        F.count(train_date).alias("n_train"),
        F.min(train_date).alias("first_train"),
        F.max(train_date).alias("last_train"),
        F.max(F.col("is_test").cast("int")).alias("t"),
    )
    return origins.join(agg, MODEL_KEYS, "left").select(
        *MODEL_KEYS, "horizon", "origin",
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        "first_train", "last_train",
        F.coalesce(F.col("t") == 1, F.lit(False)).alias("has_test"),
    )


FIT_SCHEMA = (
    "state string, type string, anchor date, tb int, horizon int, n_train long, "
    "rounds int, threshold double, base double, prediction double, status string"
)
GAIN_SCHEMA = "state string, type string, anchor date, tb int, feature string, n_splits long, gain double"


def _samples(rows: pd.DataFrame, origins: pd.DataFrame, features) -> Iterator[tuple[dict, boosting.Sample]]:
    """Each origin's key with its training rows and its scoring row, if there is one."""
    rows = rows.sort_values(["place", "date"], kind="stable")
    dates = rows["date"].to_numpy()
    labels = rows["label"].to_numpy(dtype=float, na_value=np.nan)
    X = rows[list(features)].to_numpy(dtype=float, na_value=np.nan)
    edges = [np.searchsorted(rows["place"].to_numpy(), origins["place"].to_numpy(), side) for side in ("left", "right")]
    for o, first, end in zip(origins.itertuples(index=False), *edges, strict=True):
        here = slice(first, end)
        train = (dates[here] <= o.last_train_origin) & ~np.isnan(labels[here])
        test = dates[here] == o.origin
        key = dict(state=o.state, type=o.type, anchor=o.anchor, tb=int(o.tb), horizon=int(o.horizon), n_train=int(train.sum()))
        yield key, boosting.Sample(X[here][train], labels[here][train], X[here][test][:1], int(o.seed))


def _status(sample: boosting.Sample) -> str:
    if not len(sample.y):
        return "no training rows" if len(sample.X_test) else "no data"
    return "ok" if len(sample.X_test) else "no scoring row"


def _fitted(samples: list[boosting.Sample], params: BoostParams, rounds=()) -> list[boosting.Fit | Exception]:
    """All models at once; if that fails, one by one, so a bad model doesn't stop the others."""
    try:
        return boosting.boost(samples, params, rounds)
    except Exception as error:
        return [error] if len(samples) == 1 else [fit for s in samples for fit in _fitted([s], params, rounds)]


def _boosted(params: BoostParams, rounds_list, features):
    def fit(rows: pd.DataFrame, origins: pd.DataFrame) -> pd.DataFrame:
        found = [(key | {"status": _status(s)}, s) for key, s in _samples(rows, origins, features)]
        fits = iter(_fitted([s for key, s in found if key["status"] == "ok"], params, set(rounds_list)))
        out = []
        for key, s in found:
            result = next(fits) if key["status"] == "ok" else None
            if isinstance(result, Exception):
                key["status"], result = f"failed: {type(result).__name__}: {result}", None
            out += [{**key, "rounds": r, "base": float(np.mean(s.y)) if result else None,
                     "prediction": float(result.recorded[r][0]) if result else None} for r in rounds_list]
        return pd.DataFrame(out, columns=_names(FIT_SCHEMA))
    return fit


def _stumps(params: BoostParams, features):
    def fit(rows: pd.DataFrame, origins: pd.DataFrame) -> pd.DataFrame:
        out = []
        for key, s in _samples(rows, origins, features):
            key |= {"rounds": 1, "status": _status(s)}
            known = ~np.isnan(s.X[:, 0])
            if known.any():
                names = "threshold", "base", "prediction"
                key |= zip(names, boosting.stump_predict(
                    s.X[known, 0], s.y[known], s.X_test[0, 0] if len(s.X_test) else None, params.learning_rate, params.reg_lambda))
            out.append(key)
        return pd.DataFrame(out, columns=_names(FIT_SCHEMA))
    return fit


def _gains(params: BoostParams, features):
    def fit(rows: pd.DataFrame, origins: pd.DataFrame) -> pd.DataFrame:
        found = [(key, s) for key, s in _samples(rows, origins, features) if len(s.y)]
        out = [{**key, "feature": name, "n_splits": n, "gain": gain}
               for (key, _), result in zip(found, boosting.boost([s for _, s in found], params), strict=True)
               for name, n, gain in zip(features, result.n_splits, result.gains, strict=True)]
        return pd.DataFrame(out, columns=_names(GAIN_SCHEMA))
    return fit


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]


ARROW_TYPES = {"string": pa.string(), "date": pa.date32(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64()}


def _grouped(rows: DataFrame, origins: DataFrame, features, fit, schema: str, cfg: RunConfig | None = None) -> DataFrame:
    """Run ``fit`` on the supervised rows and origins of one state after the other.

    With ``cfg``, ``rows`` are demand grids and weather rows, and a state's supervised rows are made
    from it right before its fits, so they are neither written, shuffled nor sorted.
    A task holds one state's rows at a time: they grow
    with the length of a series but not with the number of series. A model's features are drawn
    by the names in its key, or by a column ``seed`` of the origins.
    """
    ship_by_value()
    # The models of a horizon and slot share their rows.
    place = lambda horizon, tb: horizon * 10_000 + tb
    seed = F.col("seed") if "seed" in origins.columns else model_seed("state", "anchor")
    rows = marked(rows) if cfg else rows.select("state", "date", "tb", "horizon", *features, "label")
    # Both tables may come from the same one; the new name keeps their states apart.
    o = origins.select(F.col("state").alias("state"), "horizon", place(F.col("horizon"), F.col("tb")).alias("place"), "tb", "type", "anchor",
                       seed.alias("seed"), *[F.unix_date(day).alias(day) for day in ("origin", "last_train_origin")])
    types = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (column.split() for column in schema.split(","))])

    def fit_state(series: pa.Table, runs: pa.Table) -> pa.Table:
        if cfg:
            series = series_rows(series, cfg) if len(series) else NO_ROWS
        if len(series):
            series = series.set_column(series.schema.get_field_index("date"), "date", series["date"].cast(pa.int32()))
        table = series.select(["horizon", "date", "tb", *features, "label"]).to_pandas()
        table["place"] = place(table["horizon"], table["tb"])
        return pa.Table.from_pandas(fit(table, runs.to_pandas()), types, preserve_index=False)

    return rows.groupBy("state").cogroup(o.groupBy("state")).applyInArrow(fit_state, schema)


def model_seed(state, anchor) -> F.Column:
    """Seed of a model: a checksum of its state, run type, anchor day and slot."""
    return F.crc32(F.concat_ws("|", state, "type", anchor, "tb"))


def fit_models(
    supervised: DataFrame, origins: DataFrame, params: BoostParams | None = None,
    mode: str = "boost", rounds_list=None, features=FEATURES, cfg: RunConfig | None = None,
) -> DataFrame:
    """Fit one model per origin row and score its scoring row, in parallel.

    The expanding training window of every anchor is cut inside its group. Every
    origin has a row for each round count; its ``status`` tells why a prediction is missing.
    With ``cfg``, ``supervised`` holds the demand grids and weather rows that the supervised rows are made from.
    """
    params = params or BoostParams()
    if mode == "stump":
        return _grouped(supervised, origins, features, _stumps(params, features), FIT_SCHEMA, cfg)
    rounds_list = sorted(set(rounds_list or [params.rounds]))
    return _grouped(supervised, origins, features, _boosted(replace(params, rounds=max(rounds_list)), rounds_list, features), FIT_SCHEMA, cfg)


def feature_importance(supervised: DataFrame, origins: DataFrame, params: BoostParams | None = None,
                       features=FEATURES, cfg: RunConfig | None = None) -> DataFrame:
    """How much each feature's splits lower the training error of a state's models.

    ``gain`` adds up, over all splits on a feature, the fall in squared error plus
    penalty; ``share`` is its part of the state's total, NULL if no tree has a split.
    """
    gains = _grouped(supervised, origins, features, _gains(params or BoostParams(), features), GAIN_SCHEMA, cfg)
    sums = gains.groupBy("state", "feature").agg(
        F.count(F.lit(1)).alias("n_models"), F.sum("n_splits").alias("n_splits"), F.sum("gain").alias("gain"))
    every = origins.select("state").distinct().select("state", F.explode(F.array(*map(F.lit, features))).alias("feature"))
    rows = every.join(sums, ["state", "feature"], "left").fillna(0)
    total = F.sum("gain").over(Window.partitionBy("state"))
    return rows.withColumn("share", F.when(total > 0, F.col("gain") / total))


def on_days(clean: DataFrame, days: DataFrame) -> DataFrame:
    """Clean rows of the days in the only column of ``days``.

    A run looks up few days, so only their rows are shuffled, not whole series.
    """
    return clean.join(F.broadcast(days.toDF("date").distinct()), "date", "left_semi")


def forecast_records(
    origins: DataFrame, predictions: DataFrame, clean: DataFrame, series: DataFrame,
    cfg: RunConfig, pred_col: str = "prediction",
) -> DataFrame:
    """Forecast-table rows: target time, prediction, actual, errors and run tags.

    Actuals come from the clean series for backtest rows only; live rows have
    none.
    """
    p = predictions.select(*MODEL_KEYS, F.col(pred_col).alias("demand"))
    actual = on_days(clean, origins.select("target")).select(
        "state", F.col("datetime").alias("target_ts"),
        F.col("demand").alias("actual"), F.col("imputed").alias("actual_imp"),
    )
    reg = series.select("state", "region", F.col("regionId").alias("region_id"))
    rows = (
        origins.join(p, MODEL_KEYS, "left")
        .withColumn("target_ts", date_at_slot("target", "tb", cfg.slot_minutes))
        .join(actual, ["state", "target_ts"], "left")
        .join(reg, "state", "left")
    )
    tested = F.col("type") == "tested"
    demand_a = F.when(tested, F.col("actual"))
    ae = abs_error("demand", demand_a)
    return rows.select(
        F.col("target_ts").alias("datetime"),
        F.to_date("target_ts").alias("date"),
        F.date_format("target_ts", "HH:mm:ss").alias("time"),
        F.col("tb").alias("time_block"),
        F.col("demand").cast("double").alias("demand"),
        demand_a.alias("demand_A"),
        ae.alias("AE"),
        pct_error(ae, demand_a).alias("APE"),
        "state", "region", "region_id", "createTS", "type",
        F.col("horizon").cast("int").alias("horizon"),
        F.when(tested, F.col("actual_imp")).alias("actual_imputed"),
    )


def daily_accuracy(forecasts: DataFrame) -> DataFrame:
    """Rounded mean AE and APE of backtest rows per state, date and run."""
    return (
        forecasts.filter(F.col("type") == "tested")
        .groupBy("state", "date", "createTS")
        .agg(
            round3(F.avg("AE")).alias("MAE"),
            round3(F.avg("APE")).alias("MAPE"),
            F.min(F.struct("region", "region_id")).alias("r"),
        )
        .select("date", "MAE", "MAPE", "state", "r.region", "r.region_id", "createTS")
    )


def naive_predictions(inputs: DataFrame) -> DataFrame:
    """Origin demand of each model's scoring row, the naive forecast."""
    return inputs.filter("is_test").select(*MODEL_KEYS, F.col("demand").alias("prediction"))
