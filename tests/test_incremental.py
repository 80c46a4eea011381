"""A clean demand table that is updated day by day equals one that is built anew."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from gridcast.plans import incremental
from gridcast.plans.demand import DemandPlan
from gridcast.sources.sinks import write_batch


def test_only_quarter_hours_with_new_readings_are_looked_up(spark, tmp_path):
    hour = lambda h: dt.datetime(2024, 5, 1, h)
    row = lambda state, h, total: (state, hour(h), total, 1)
    for version, rows in enumerate([[row("a", 1, 1.0), row("a", 2, 2.0), row("b", 2, 3.0)], [row("a", 2, 5.0)], [row("a", 2, 9.0)]]):
        write_batch(spark.createDataFrame(rows, incremental.SUMS), str(tmp_path), version)
    found = incremental.stored_sums(spark, str(tmp_path), spark.createDataFrame([row("a", 2, 0.0)], incremental.SUMS), 2)
    assert sorted((r.state, r.total) for r in found.collect()) == [("a", 5.0), ("b", 3.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("LeftSemi")  # The other rows go before the window deals them out.
