"""Time-slot and error expressions on naive local timestamps.

All timestamps are ``TIMESTAMP_NTZ`` wall-clock times, so no expression here
depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to_slot(ts, minutes: int = 15) -> Column:
    """Floor a timestamp to the start of its slot, dropping seconds."""
    return F.window(_c(ts), f"{minutes} minutes").start


def slot_of(ts, minutes: int = 15) -> Column:
    """One-based slot of the day: (hour * 60 + minute) div minutes + 1."""
    ts = _c(ts)
    return ((F.hour(ts) * 60 + F.minute(ts)) / F.lit(minutes)).cast("int") + F.lit(1)


def time_of(ts) -> Column:
    """Time of day as ``HH:mm:ss``."""
    return F.date_format(_c(ts), "HH:mm:ss")


def wall_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00 of the wall-clock time, as a long."""
    ts = _c(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def combine_date_seconds(date, seconds) -> Column:
    """Timestamp of a date plus a number of seconds since its midnight."""
    return F.timestamp_add("SECOND", _c(seconds), _c(date).cast("timestamp_ntz"))


def date_at_slot(date, slot, minutes: int = 15) -> Column:
    """Start of one-based slot ``slot`` on ``date``."""
    return F.timestamp_add(
        "MINUTE", (_c(slot) - 1) * minutes, _c(date).cast("timestamp_ntz")
    )


def round3(x) -> Column:
    """Round half up to three decimals: floor(x * 1000 + 0.5) / 1000.

    Written this way it gives the same double in every SQL engine, which the
    built-in rounding functions do not.
    """
    return F.floor(_c(x) * 1000 + 0.5).cast("double") / 1000


def abs_error(pred, actual) -> Column:
    return round3(F.abs(_c(pred) - _c(actual)))


def pct_error(ae, actual) -> Column:
    """The rounded absolute error as a percentage of the actual; NULL at zero."""
    actual = _c(actual)
    return F.when(actual != 0, round3(_c(ae) / actual * 100))


def ts_literal(value: dt.datetime) -> Column:
    """A naive timestamp literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")
