"""Composed plans: the cleaning, weather, feature and forecasting jobs."""
