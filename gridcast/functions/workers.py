"""What Python workers need to run this package's functions."""

from __future__ import annotations


def ship_by_value() -> None:
    """Send this package's code with the grouped tasks.

    Python workers then need only NumPy and pandas, not an installed copy of
    the package.
    """
    import gridcast
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(gridcast)
