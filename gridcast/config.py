"""Run parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from zoneinfo import ZoneInfo

# Grid regions whose states are forecast: the three northern and three western
# regions. Northern states read the northern feed, western states the western one.
NORTHERN_REGIONS = ("N1", "N2", "N3")
WESTERN_REGIONS = ("W1", "W2", "W3")
FORECAST_REGIONS = NORTHERN_REGIONS + WESTERN_REGIONS

# The six weather measures used as model features, in feature order.
WEATHER_COLUMNS = (
    "temperature",
    "dewPoint",
    "humidity",
    "windSpeed",
    "windDirectionDegrees",
    "cloudcover",
)
# The four demand features, measured at the forecast origin.
DEMAND_FEATURES = ("demand", "demand_lag1", "demand_lag2", "demand_week")
FEATURES = WEATHER_COLUMNS + DEMAND_FEATURES

DEFAULT_AS_OF = dt.datetime(2024, 5, 30, 14, 7, 0)


@dataclass(frozen=True)
class BoostParams:
    """Settings of the per-slot gradient-boosted tree models."""

    rounds: int = 10
    max_depth: int = 2
    learning_rate: float = 0.1
    colsample: float = 0.2
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    base_score: float | None = None  # None starts from the mean training label


@dataclass(frozen=True)
class RunConfig:
    """One forecast run: the as-of instant and the cleaning and model settings."""

    as_of: dt.datetime = DEFAULT_AS_OF
    slot_minutes: int = 15
    regions: tuple[str, ...] = FORECAST_REGIONS
    states: tuple[str, ...] | None = None
    provider: str = "FIO"
    minimum: float = 0.0
    min_temperature: float = 0.0
    q_lo: float = 0.0001
    q_hi: float = 0.9999
    warmup_days: int = 8
    horizons: tuple[int, ...] = (2, 3)
    boost: BoostParams = field(default_factory=BoostParams)

    def __post_init__(self):
        if 1440 % self.slot_minutes:
            raise ValueError("slot_minutes must divide 1440")

    @property
    def today(self) -> dt.date:
        return self.as_of.date()

    @property
    def slots_per_day(self) -> int:
        return 1440 // self.slot_minutes

    @property
    def as_of_slot(self) -> int:
        """One-based slot of the day that holds the as-of instant."""
        return (self.as_of.hour * 60 + self.as_of.minute) // self.slot_minutes + 1

    @property
    def create_ts(self) -> dt.datetime:
        """Run stamp: the as-of instant floored to the start of its slot."""
        start = (self.as_of_slot - 1) * self.slot_minutes
        return dt.datetime.combine(self.today, dt.time(start // 60, start % 60))

    @property
    def run(self) -> str:
        """The run stamp as stored tables name it."""
        return self.create_ts.strftime("%Y%m%dT%H%M%S")

    @classmethod
    def at(cls, instant: dt.datetime, zone: str = "Asia/Kolkata", **settings) -> "RunConfig":
        """A run at an instant with a time zone, read as local wall-clock time like the tables' times."""
        if instant.tzinfo is None:
            raise ValueError("the instant needs a time zone")
        local = instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None, microsecond=0)
        return cls(as_of=local, **settings)

    def with_(self, **kw) -> "RunConfig":
        return replace(self, **kw)
