"""Steps that work on whole series: clean demand from buckets, and the inputs of the models."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridcast.config import RunConfig
from gridcast.plans import demand, features, forecast
from gridcast.plans.run import ForecastPlan
from gridcast.sources.readers import load_inputs
from tests.frames import assert_same_rows


def test_a_forecast_writes_only_the_clean_series_of_its_demand(spark, sf001, monkeypatch):
    inputs, cfg, written = load_inputs(spark, sf001), RunConfig(), []
    plain = demand.DemandPlan(inputs, cfg)
    cut = demand.cut_lineage
    monkeypatch.setattr(demand, "cut_lineage", lambda table: written.append(table.columns) or cut(table))
    plan = ForecastPlan(inputs, cfg)
    assert_same_rows(plan.clean_demand.toPandas(), plain.clean.toPandas())
    assert len(written) == 1 and "imputed" in written[0]
    assert_same_rows(plan.demand.d0.toPandas(), plain.d0.select("state", "d0").toPandas())


def test_model_inputs_equal_a_join_of_supervised_rows_and_origins(spark, sf001):
    plan = ForecastPlan(load_inputs(spark, sf001), RunConfig())
    origins = plan.origins()
    rows = features.supervised_table(plan.covariates, plan.cfg).join(
        origins.drop("createTS", "target"), ["state", "horizon", "tb"])
    test = F.col("date") == F.col("origin")
    train = (F.col("date") <= F.col("last_train_origin")) & F.col("label").isNotNull()
    got = plan.model_inputs(origins)
    expected = rows.filter(train | test).withColumn("is_test", test).select(*got.columns).toPandas()
    assert len(expected) and expected.is_test.any()
    assert_same_rows(got.toPandas(), expected)
    assert_same_rows(plan.model_inputs(origins, scoring_only=True).toPandas(), expected[expected.is_test])
    # Supervised rows aren't sorted for windows or shuffled to meet their origins.
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert forecast.naive_predictions(got).count() == expected.is_test.sum()
