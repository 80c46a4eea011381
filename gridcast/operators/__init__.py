"""Keyed DataFrame operators: cleaning, grids, filling, features, models."""
