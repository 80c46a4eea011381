"""Readers and writers of the job's tables."""

from gridcast.sources.readers import (
    Inputs,
    load_inputs,
    read_feed_stream,
    read_forecasts,
    read_northern,
    read_registry,
    read_weather,
    read_western,
)

__all__ = [
    "Inputs",
    "load_inputs",
    "read_feed_stream",
    "read_forecasts",
    "read_northern",
    "read_registry",
    "read_weather",
    "read_western",
]
