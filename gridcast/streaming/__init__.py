"""Structured Streaming jobs over the demand feeds, weather and forecast tables."""
