"""Demand cleaning: raw feed readings to a gap-free slot series per state."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import RunConfig
from gridcast.functions import date_literal, ship_by_value, time_of
from gridcast.operators import clean, fill, grid, routing
from gridcast.sources.readers import Inputs
from gridcast.sources.sinks import cut_lineage


@dataclass
class DemandPlan:
    """The stages of demand cleaning for one run, as lazy DataFrames."""

    inputs: Inputs
    cfg: RunConfig
    materialize: bool = False  # write the trimmed buckets once for reuse
    materialize_clean: bool = False  # write the clean series once instead, where only they are reused

    @cached_property
    def series(self) -> DataFrame:
        return routing.select_series(self.inputs.registry, self.cfg.regions, self.cfg.states)

    @cached_property
    def routed(self) -> DataFrame:
        return routing.route_demand(self.series, self.inputs.northern, self.inputs.western)

    @cached_property
    def valid(self) -> DataFrame:
        return clean.valid_readings(self.routed, self.cfg.as_of, self.cfg.minimum)

    @cached_property
    def buckets(self) -> DataFrame:
        return clean.bucket_mean(self.valid, slot_minutes=self.cfg.slot_minutes)

    @cached_property
    def quantiles(self) -> DataFrame:
        return clean.series_quantiles(self.buckets, lo=self.cfg.q_lo, hi=self.cfg.q_hi)

    @cached_property
    def trimmed(self) -> DataFrame:
        """Bucket means within their series' quantiles.

        When the plan is materialized this table is written to the checkpoint
        folder once: the raw feeds are then read a single time, however many
        stages (first complete day, grids, actuals) use the buckets.
        """
        t = clean.trim_to_quantiles(self.buckets, lo=self.cfg.q_lo, hi=self.cfg.q_hi)
        return cut_lineage(t) if self.materialize else t

    @cached_property
    def d0(self) -> DataFrame:
        if self.materialize_clean:
            return cut_lineage(self.clean.groupBy("state").agg(F.min("date").alias("d0")))
        d0 = clean.first_complete_day(self.trimmed, slot_minutes=self.cfg.slot_minutes)
        return cut_lineage(d0) if self.materialize else d0

    def spine(self, extra_days: int = 0) -> DataFrame:
        end = self.cfg.today + dt.timedelta(days=extra_days)
        return grid.time_spine(self.d0, end, slot_minutes=self.cfg.slot_minutes)

    @cached_property
    def regular(self) -> DataFrame:
        return grid.regularize(self.trimmed, slot_minutes=self.cfg.slot_minutes)

    @cached_property
    def clean(self) -> DataFrame:
        if self.materialize_clean:
            # The time of day is made only where it is read: for whole series it takes longer than their gaps.
            return with_time(cut_lineage(series_of_buckets(self.buckets, self.cfg)))
        today = date_literal(self.cfg.today)
        ends = self.d0.filter(F.col("d0") <= today).select("state", F.explode(F.array("d0", today)).alias("date"))
        return clean_series(ends, self.trimmed, self.cfg.slot_minutes)


SERIES_SCHEMA = "state string, datetime timestamp_ntz, date date, tb int, demand double, imputed boolean"
NO_SERIES = pa.schema([("state", pa.string()), ("datetime", pa.timestamp("us")), ("date", pa.date32()),
                       ("tb", pa.int32()), ("demand", pa.float64()), ("imputed", pa.bool_())]).empty_table()


def slot_numbers(buckets: pa.ChunkedArray, slot_minutes: int) -> np.ndarray:
    """Each bucket's slot, counted since 1970."""
    return buckets.cast(pa.timestamp("us")).cast(pa.int64()).to_numpy() // (slot_minutes * 60_000_000)


def series_table(state: str, slots: np.ndarray, demand: np.ndarray, first: int, last: int, slot_minutes: int, shift: int = 0) -> pa.Table:
    """A state's clean series from day ``first`` through ``last``, moved by ``shift`` days."""
    per_day = 1440 // slot_minutes
    filled, measured = fill.fill_days(slots, demand, first, last, per_day)
    at = np.arange(len(filled)) + (first + shift) * per_day
    return pa.table({
        "state": pa.repeat(state, len(at)), "datetime": pa.array(at * (slot_minutes * 60_000_000)).cast(pa.timestamp("us")),
        "date": pa.array((at // per_day).astype(np.int32)).cast(pa.date32()), "tb": pa.array((at % per_day + 1).astype(np.int32)),
        "demand": pa.array(filled, mask=np.isnan(filled)), "imputed": ~measured})


def series_of_buckets(buckets: DataFrame, cfg: RunConfig) -> DataFrame:
    """Each state's clean series, trimmed, begun at its first complete day and filled where its buckets are.

    Buckets are shuffled once, and neither they nor their quantiles are written. States without
    a complete day have no rows.
    """
    ship_by_value()
    minutes, per_day, today = cfg.slot_minutes, cfg.slots_per_day, (cfg.today - dt.date(1970, 1, 1)).days

    def series(rows: pa.Table) -> pa.Table:
        slots, demand = slot_numbers(rows["bucket"], minutes), rows["demand"].to_numpy()
        ordered = np.sort(demand)
        kept = (demand > clean.quantile(ordered, cfg.q_lo)) & (demand < clean.quantile(ordered, cfg.q_hi))
        days, n = np.unique(slots[kept] // per_day, return_counts=True)
        complete = days[n == per_day]
        if not len(complete) or complete[0] > today:
            return NO_SERIES
        return series_table(rows["state"][0].as_py(), slots[kept], demand[kept], int(complete[0]), today, minutes)

    # Tasks of whole series that aren't merged, so that their sorts don't spill.
    parts = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return buckets.select("state", "bucket", "demand").repartition(parts, "state").groupBy("state").applyInArrow(series, SERIES_SCHEMA)


def with_time(series: DataFrame) -> DataFrame:
    return series.select("state", "datetime", "date", time_of("datetime").alias("time"), "tb", "demand", "imputed")


def clean_series(spine: DataFrame, trimmed: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Each state's grid filled from trimmed bucket values: by slot across days, then by slot mean.

    ``spine`` needs only the first and last ``date`` of each state's grid. ``imputed``
    marks rows whose value was not measured. Only buckets are shuffled: a state's grid is
    made and filled where they are.
    """
    ship_by_value()

    def series(days: pa.Table, buckets: pa.Table) -> pa.Table:
        if not len(days):
            return NO_SERIES
        day = days["date"].cast(pa.int32()).to_numpy()
        known = buckets.filter(buckets["demand"].is_valid())
        return series_table(days["state"][0].as_py(), slot_numbers(known["bucket"], slot_minutes), known["demand"].to_numpy(),
                            int(day.min()), int(day.max()), slot_minutes)

    buckets = trimmed.select("state", "bucket", "demand").groupBy("state")
    # Both tables may come from the same one; the new name keeps their states apart.
    ends = spine.select(F.col("state").alias("state"), "date").groupBy("state")
    return with_time(ends.cogroup(buckets).applyInArrow(series, SERIES_SCHEMA))
