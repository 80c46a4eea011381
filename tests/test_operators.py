"""Small hand-worked cases for the cleaning, grid, filling and feature operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.config import WEATHER_COLUMNS, RunConfig
from gridcast.functions import abs_error, floor_to_slot, pct_error, round3, slot_of
from gridcast.operators import clean, fill, grid
from gridcast.plans import features
from gridcast.plans.demand import clean_series
from gridcast.plans.forecast import daily_accuracy, fit_models, forecast_origins

D = dt.datetime


def test_floor_and_slot(spark):
    df = spark.createDataFrame(
        [(D(2024, 1, 1, 0, 14, 59),), (D(2024, 1, 1, 0, 15),), (D(2024, 1, 1, 23, 59, 59),)],
        "ts timestamp_ntz",
    )
    got = df.select(floor_to_slot("ts").alias("b"), slot_of("ts").alias("tb")).collect()
    assert [r.b for r in got] == [D(2024, 1, 1), D(2024, 1, 1, 0, 15), D(2024, 1, 1, 23, 45)]
    assert [r.tb for r in got] == [1, 2, 96]


def test_valid_readings_and_bucket_mean(spark):
    t = D(2024, 1, 1, 10, 1)
    rows = [("a", t, 10.0), ("a", t, 20.0), ("a", t, 0.0), ("a", t, -5.0), ("a", t, None),
            ("a", t, float("nan")), ("a", D(2024, 1, 2), 1.0)]
    df = spark.createDataFrame(rows, "state string, site_time timestamp_ntz, demand double")
    v = clean.valid_readings(df, D(2024, 1, 1, 12))
    assert v.count() == 3
    b = clean.bucket_mean(v).collect()
    assert len(b) == 1 and b[0].demand == 10.0 and b[0].n_readings == 3


def _buckets(spark, values, state="a"):
    rows = [(state, D(2024, 1, 1) + dt.timedelta(minutes=15 * i), float(v), 1) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "state string, bucket timestamp_ntz, demand double, n_readings bigint")


def test_quantiles_and_trim(spark):
    b = _buckets(spark, [10, 20, 30, 40, 50])
    q = clean.series_quantiles(b).collect()[0]
    assert q.q_lo == pytest.approx(10.004) and q.q_hi == pytest.approx(49.996)
    kept = sorted(r.demand for r in clean.quantile_trim(b, clean.series_quantiles(b)).collect())
    assert kept == [20.0, 30.0, 40.0]


def test_constant_series_is_trimmed_away(spark):
    b = _buckets(spark, [7, 7, 7, 7])
    assert clean.quantile_trim(b, clean.series_quantiles(b)).count() == 0


def test_one_pass_trim_matches_two_pass(spark):
    a = _buckets(spark, [5, 1, 9, 9, 3, 7, 2, 8], "a")
    b = _buckets(spark, [4, 4, 4], "b")
    c = _buckets(spark, [1.5, 100.0, -2.0, 6.25, 6.25, 0.0], "c")
    buckets = a.unionByName(b).unionByName(c)
    for lo, hi in ((0.0001, 0.9999), (0.2, 0.8)):
        two = clean.quantile_trim(buckets, clean.series_quantiles(buckets, lo=lo, hi=hi))
        one = clean.trim_to_quantiles(buckets, lo=lo, hi=hi)
        assert sorted(one.collect()) == sorted(two.collect())
    two = clean.quantile_trim(buckets, clean.approx_series_quantiles(buckets))
    one = clean.trim_to_quantiles(buckets, accuracy=100_000)
    assert sorted(one.collect()) == sorted(two.collect())


def _day_buckets(spark, days):
    rows = []
    for day, slots in days.items():
        for s in slots:
            rows.append(("a", D(2024, 1, day) + dt.timedelta(minutes=15 * (s - 1)), 1.0, 1))
    return spark.createDataFrame(rows, "state string, bucket timestamp_ntz, demand double, n_readings bigint")


def test_first_complete_day(spark):
    full = range(1, 97)
    b = _day_buckets(spark, {1: range(5, 97), 2: [s for s in full if s != 40], 3: full, 4: range(1, 50)})
    r = clean.first_complete_day(b).collect()
    assert r[0].d0 == dt.date(2024, 1, 3) and r[0].n_complete_days == 1


def test_partial_only_day_is_not_complete(spark):
    b = _day_buckets(spark, {1: range(1, 41)})
    assert clean.first_complete_day(b).count() == 0


def test_linear_fill_along_time(spark):
    vals = [None, 10.0, None, None, 40.0, None]
    rows = [("a", D(2024, 1, 1) + dt.timedelta(minutes=15 * i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "state string, datetime timestamp_ntz, x double")
    got = [r.x for r in fill.interpolate_time(df, ["x"]).orderBy("datetime").collect()]
    assert got == [None, 10.0, 20.0, 30.0, 40.0, 40.0]


def _fill_by_scan(xs, vs):
    """Linear fill of one column by scanning for the nearest known points."""
    out = []
    for i, v in enumerate(vs):
        if v is not None:
            out.append(v)
            continue
        before = [j for j in range(i) if vs[j] is not None]
        after = [j for j in range(i + 1, len(vs)) if vs[j] is not None]
        if before and after:
            p, n = before[-1], after[0]
            out.append(vs[p] + (vs[n] - vs[p]) * (xs[i] - xs[p]) / (xs[n] - xs[p]))
        else:
            out.append(vs[before[-1]] if before else None)
    return out


def test_linear_fill_matches_scan(spark):
    import random

    rnd = random.Random(3)
    rows, want = [], {}
    for key in ("a", "b", "c", "d"):
        n = rnd.randint(1, 30)
        # Uneven steps; column y is empty in series "d", z has long runs of gaps.
        steps = sorted(rnd.sample(range(0, 400), n))
        ts = [D(2024, 3, 1) + dt.timedelta(minutes=15 * k) for k in steps]
        x = [rnd.choice([None, round(rnd.uniform(-5, 50), 2)]) for _ in ts]
        y = [None if key == "d" else rnd.choice([None, None, float(rnd.randint(0, 9))]) for _ in ts]
        z = [rnd.choice([None] * 4 + [float(rnd.randint(0, 99))]) for _ in ts]
        secs = [k * 900 for k in steps]
        for c, vs in (("x", x), ("y", y), ("z", z)):
            want[(key, c)] = _fill_by_scan(secs, vs)
        rows += [(key, t, a, b_, c_) for t, a, b_, c_ in zip(ts, x, y, z)]
    df = spark.createDataFrame(rows, "state string, datetime timestamp_ntz, x double, y double, z double")
    got = fill.interpolate_time(df, ["x", "y", "z"]).orderBy("state", "datetime").collect()
    for key in ("a", "b", "c", "d"):
        mine = [r for r in got if r.state == key]
        for c in ("x", "y", "z"):
            assert [r[c] for r in mine] == pytest.approx(want[(key, c)], nan_ok=True)


def test_slot_mean_fill(spark):
    vals = [None, 10.0, 20.0, 30.0, 40.0, 40.0]
    rows = [("a", D(2024, 1, 1 + i), dt.date(2024, 1, 1 + i), 1, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "state string, datetime timestamp_ntz, date date, tb int, demand double")
    got = [r.demand for r in fill.slot_mean_fill(df).orderBy("date").collect()]
    assert got == [28.0, 10.0, 20.0, 30.0, 40.0, 40.0]


def test_interpolate_by_slot_ignores_other_slots(spark):
    rows = []
    for i, v in enumerate([100.0, None, 140.0, None]):
        day = D(2024, 1, 1 + i)
        rows.append(("a", day, day.date(), 1, v))
        rows.append(("a", day + dt.timedelta(minutes=15), day.date(), 2, 900.0))
    df = spark.createDataFrame(rows, "state string, datetime timestamp_ntz, date date, tb int, demand double")
    got = [r.demand for r in fill.interpolate_by_slot(df).filter("tb = 1").orderBy("date").collect()]
    assert got == [100.0, 120.0, 140.0, 140.0]


def test_align_averages_instants_and_drops_off_grid(spark):
    spine = spark.createDataFrame([("a", D(2024, 1, 1, 10))], "state string, datetime timestamp_ntz")
    rows = spark.createDataFrame(
        [("a", D(2024, 1, 1, 10), 20.0), ("a", D(2024, 1, 1, 10), 22.0), ("a", D(2024, 1, 1, 10, 7), 99.0)],
        "state string, instant timestamp_ntz, temperature double",
    )
    got = grid.align_to_grid(spine, rows, ["temperature"]).collect()
    assert len(got) == 1 and got[0].temperature == 21.0


def test_time_spine_bounds(spark):
    starts = spark.createDataFrame([("a", dt.date(2024, 1, 1)), ("b", dt.date(2024, 1, 5))], "state string, d0 date")
    s = grid.time_spine(starts, dt.date(2024, 1, 2))
    assert s.filter("state = 'a'").count() == 192 and s.filter("state = 'b'").count() == 0


def test_lags_labels_and_warmup(spark):
    """demand = 100 * day + tb from day 0 gives the hand-derived features at day 8, slot 1."""
    d0 = dt.date(2024, 1, 1)
    rows = []
    for day in range(12):
        for tb in range(1, 97):
            ts = D(2024, 1, 1) + dt.timedelta(days=day, minutes=15 * (tb - 1))
            rows.append(("a", ts, ts.date(), tb, float(100 * day + tb)))
    demand = spark.createDataFrame(rows, "state string, datetime timestamp_ntz, date date, tb int, demand double")
    weather = demand.select("state", "datetime", "date", "tb",
                            *[F.lit(1.0).alias(c) for c in ("temperature", "dewPoint", "humidity",
                                                            "windSpeed", "windDirectionDegrees", "cloudcover")])
    cfg = RunConfig(as_of=D(2024, 1, 12, 12))
    sup = features.supervised_table(features.covariate_grid(weather, demand), cfg)
    first = sup.agg(F.min("date")).first()[0]
    assert first == d0 + dt.timedelta(days=8)
    r = {x.horizon: x for x in sup.filter((F.col("date") == first) & (F.col("tb") == 1)).collect()}
    assert r[2].demand == 801 and r[2].demand_lag1 == 796 and r[2].demand_lag2 == 795
    assert r[2].demand_week == 101 and r[2].label == 1001 and r[3].label == 1101


def test_errors_and_accuracy(spark):
    rows = [(110.0, 100.0), (90.0, 80.0), (50.0, None)]
    df = spark.createDataFrame(rows, "p double, a double")
    ae = abs_error("p", "a")
    got = df.select(ae.alias("AE"), pct_error(ae, F.col("a")).alias("APE")).collect()
    assert [r.AE for r in got] == [10.0, 10.0, None]
    assert [r.APE for r in got] == [10.0, 12.5, None]
    fc = spark.createDataFrame(
        [(dt.date(2024, 1, 1), r.AE, r.APE, "s", "N1", 1, D(2024, 1, 2), "tested") for r in got],
        "date date, AE double, APE double, state string, region string, region_id int, "
        "createTS timestamp_ntz, type string",
    )
    acc = daily_accuracy(fc).collect()[0]
    assert acc.MAE == 10.0 and acc.MAPE == 11.25


def test_round3_is_half_up(spark):
    df = spark.createDataFrame([(1.0005,), (2.0004,), (-1.0005,)], "x double")
    assert [r.r for r in df.select(round3("x").alias("r")).collect()] == [1.001, 2.0, -1.0]


@pytest.mark.parametrize("minute,expect_long", [(5, 96), (23 * 60 + 50, 1), (14 * 60 + 7, 40)])
def test_origins_horizons(spark, minute, expect_long):
    as_of = D(2024, 1, 28) + dt.timedelta(minutes=minute)
    states = spark.createDataFrame([("a",)], "state string")
    o = forecast_origins(states, RunConfig(as_of=as_of))
    tested = o.filter("type = 'tested'")
    assert tested.filter("horizon = 3").count() == expect_long
    live = o.filter("type = 'live' and tb = 1").first()
    assert live.target == dt.date(2024, 1, 30)


def test_origins_dates():
    cfg = RunConfig(as_of=D(2024, 1, 28, 12, 7))
    assert cfg.as_of_slot == 49 and cfg.create_ts == D(2024, 1, 28, 12, 0)


def test_clean_series_marks_imputed(spark):
    spine = grid.time_spine(spark.createDataFrame([("a", dt.date(2024, 1, 1))], "state string, d0 date"),
                            dt.date(2024, 1, 3))
    rows = []
    for day in (1, 3):
        for s in range(96):
            rows.append(("a", D(2024, 1, day) + dt.timedelta(minutes=15 * s), float(day * 10), 1))
    trimmed = spark.createDataFrame(rows, "state string, bucket timestamp_ntz, demand double, n_readings bigint")
    c = clean_series(spine, trimmed).filter("date = '2024-01-02'").collect()
    assert all(r.imputed and r.demand == 20.0 for r in c) and len(c) == 96


def test_clean_series_needs_only_the_ends_of_a_grid(spark):
    """Made-up demand with gaps of slots and days; two states without a grid or without buckets."""
    rows = [(state, D(2024, 1, 1) + dt.timedelta(minutes=15 * k), float(k * k % 101)) for state in "ab" for k in range(96 * 9)
            if k < 96 or k % 7 and k // 96 not in (3, 4)]
    trimmed = spark.createDataFrame(rows, "state string, bucket timestamp_ntz, demand double")
    d0 = spark.createDataFrame([("a", dt.date(2024, 1, 1)), ("a", dt.date(2024, 1, 10)), ("c", dt.date(2024, 1, 2))], "state string, date date")
    grid_rows = grid.time_spine(d0.filter("state = 'a'").groupBy("state").agg(F.min("date").alias("d0")), dt.date(2024, 1, 10))
    aligned = grid.align_to_grid(grid_rows.drop("time"), trimmed, ["demand"], ts="bucket").withColumn("imputed", F.col("demand").isNull())
    expected = fill.slot_mean_fill(fill.interpolate_by_slot(aligned))
    got = clean_series(d0, trimmed)
    same = got.filter("state = 'a'").select(*expected.columns)
    assert same.count() == 960 and same.exceptAll(expected).isEmpty()
    assert got.filter("state <> 'a'").select("state", "demand", "imputed").distinct().collect() == [("c", None, True)]


def test_aligned_series_are_shuffled_once_for_all_later_windows(spark):
    instant = dt.datetime(2024, 1, 1)
    spine = spark.createDataFrame([("a", instant)], "state string, datetime timestamp_ntz")
    rows = spark.createDataFrame([("a", instant, 1.0), ("a", instant, 2.0), (None, instant, 3.0)], "state string, instant timestamp_ntz, temperature double")
    aligned = fill.interpolate_time(grid.align_to_grid(spine, rows, ["temperature"]), ["temperature"])
    assert aligned._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [r.temperature for r in aligned.collect()] == [1.5]


def test_tasks_of_whole_series_are_not_merged(spark):
    instant = dt.datetime(2024, 1, 1)
    rows = [(f"s{k}", instant, 0.0) for k in range(40)]
    spine = spark.createDataFrame([r[:2] for r in rows], "state string, datetime timestamp_ntz")
    values = spark.createDataFrame(rows, "state string, instant timestamp_ntz, temperature double")
    aligned = grid.align_to_grid(spine, values, ["temperature"])
    assert aligned.select(F.spark_partition_id()).distinct().count() == 4
    buckets = values.withColumnRenamed("instant", "bucket").unionByName(
        spark.createDataFrame([(r[0], instant, v) for r in rows for v in (-1.0, 1.0)], "state string, bucket timestamp_ntz, temperature double"))
    trimmed = clean.trim_to_quantiles(buckets, value="temperature")
    assert trimmed.select(F.spark_partition_id()).distinct().count() == 4


def test_supervised_rows_of_a_series_with_gaps_equal_those_of_windows(spark):
    cfg, rows = RunConfig(as_of=D(2024, 1, 12, 12)), []
    for state, first in (("a", 1), ("b", 3)):
        for k in range(96 * (15 - first)):
            ts = D(2024, 1, first) + dt.timedelta(minutes=15 * k)
            known = k % 4 == 1 and ts.day != 6
            weather = [float((k * 7 + c) % 31) if known and (c or k > 900) else None for c in range(6)]
            rows.append((state, ts, ts.date(), k % 96 + 1, *weather, float(k * k % 101) if ts.day <= 12 else None))
    columns = ", ".join(f"{c} double" for c in (*WEATHER_COLUMNS, "demand"))
    gaps = spark.createDataFrame(rows, f"state string, datetime timestamp_ntz, date date, tb int, {columns}")
    expected = features.supervised_table(features.short_lags(fill.interpolate_time(gaps, WEATHER_COLUMNS)), cfg)
    got = features.supervised_series(gaps, cfg)
    assert got.columns == expected.columns and got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()
    origins = forecast_origins(gaps, cfg)
    fits = fit_models(gaps, origins, cfg=cfg)
    assert fits.exceptAll(fit_models(expected, origins)).isEmpty() and fits.filter("status = 'ok'").count() > 0
