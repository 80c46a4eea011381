"""Gap filling: linear interpolation along time or along same-slot days."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import wall_seconds


def fill_linear(
    df: DataFrame, partition_by, order_by: str, position, columns
) -> DataFrame:
    """Fill NULLs of ``columns`` linearly in ``position`` within each partition.

    A NULL between two known values becomes pv + (nv - pv) * (x - px) / (nx - px),
    from the previous known point (px, pv) and the next (nx, nv). After the
    last known value it repeats that value; before the first it stays NULL.
    Known values never change; each column is filled on its own.

    Previous and next known points come from two running windows (one in each
    direction), which Spark evaluates in a single pass per sort. A frame that
    ends at the partition's end would be quadratic, so none is used.
    """
    pos = "__pos"
    df = df.withColumn(pos, position)
    fwd = Window.partitionBy(*partition_by).orderBy(F.col(order_by).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bwd = Window.partitionBy(*partition_by).orderBy(F.col(order_by).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The last known (position, value) of a column is one struct, so each
    # column needs a single running aggregate per direction.
    known = {c: F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("x"), F.col(c).alias("v")))
             for c in columns}
    # All running windows of one direction sit in one select, so Spark plans a
    # single Window operator (and a single sort) per direction.
    df = df.select(
        "*", *[F.last(known[c], True).over(fwd).alias(f"__p_{c}") for c in columns],
    ).select(
        "*", *[F.last(known[c], True).over(bwd).alias(f"__n_{c}") for c in columns],
    )
    filled = []
    for c in columns:
        prev, nxt = F.col(f"__p_{c}"), F.col(f"__n_{c}")
        pv, px, nv, nx = prev["v"], prev["x"], nxt["v"], nxt["x"]
        between = pv + (nv - pv) * (F.col(pos) - px) / (nx - px)
        filled.append(F.coalesce(F.col(c), F.when(nx.isNotNull(), between), pv).alias(c))
    others = [c for c in df.columns if c not in columns and not c.startswith("__")]
    original = [c for c in df.columns if not c.startswith("__")]
    out = df.select(*others, *filled)
    return out.select(*original)


def fill_series(values: np.ndarray, known: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``fill_linear`` for one column of one series in order; returns its values and which of them are known now.

    A table of values holds a series in each of its columns.
    """
    rows = np.arange(len(values)).reshape(-1, *[1] * (values.ndim - 1))
    before = np.maximum.accumulate(np.where(known, rows, -1))
    after = np.minimum.accumulate(np.where(known, rows, len(rows))[::-1])[::-1]
    found = before >= 0
    filled = np.where(found, np.take_along_axis(values, before, axis=0), values)
    row, *column = gap = np.nonzero(~known & found & (after < len(rows)))
    p, n = before[gap], after[gap]
    first, last = values[(p, *column)], values[(n, *column)]
    filled[gap] = first + (last - first) * (position[row] - position[p]) / (position[n] - position[p])
    return filled, found


def fill_days(slots: np.ndarray, values: np.ndarray, first: int, last: int, per_day: int) -> tuple[np.ndarray, np.ndarray]:
    """One series on every slot from day ``first`` through ``last``, and which slots had a value.

    ``slots`` are numbered since 1970. Gaps are filled as by ``interpolate_by_slot``,
    then ``slot_mean_fill``; a slot without any value is NaN on all days.
    """
    inside = (slots >= first * per_day) & (slots < (last + 1) * per_day)
    at, size = slots[inside] - first * per_day, (last + 1 - first) * per_day
    count = np.bincount(at, minlength=size).reshape(-1, per_day)
    with np.errstate(invalid="ignore"):
        means = np.bincount(at, values[inside], size).reshape(-1, per_day) / count
        filled, found = fill_series(means, count > 0, np.arange(len(count)))
        if not found.all():
            slot_means = np.where(found, filled, 0.0)[::-1].cumsum(axis=0)[-1] / found.sum(axis=0)
            filled = np.where(found, filled, slot_means)
    return filled.ravel(), (count > 0).ravel()


def interpolate_time(df: DataFrame, columns, keys=("state",), ts: str = "datetime") -> DataFrame:
    """Linear interpolation along time within each series."""
    return fill_linear(df, keys, ts, wall_seconds(ts), columns)


def interpolate_by_slot(df: DataFrame, columns=("demand",), keys=("state",)) -> DataFrame:
    """Linear interpolation between the same slot's neighbouring days.

    Partitioned by series and slot, ordered by date; the position is the day
    number, so a gap of several days interpolates in proportion.
    """
    return fill_linear(df, [*keys, "tb"], "date", F.unix_date("date"), columns)


def slot_mean_fill(df: DataFrame, column: str = "demand", keys=("state",)) -> DataFrame:
    """Replace a remaining NULL with the mean of its series' slot."""
    w = Window.partitionBy(*keys, "tb")
    return df.withColumn(column, F.coalesce(F.col(column), F.avg(column).over(w)))


def column_values(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """A column's values and which of them aren't NULL."""
    column = table[name].combine_chunks()
    return column.to_numpy(zero_copy_only=False), column.is_valid().to_numpy(zero_copy_only=False)
