"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that publish tables also accept ``output_dir``, which defaults to the shared scratch
directory. Each ``<area>_sql`` module reimplements the exact queries of ``<area>`` in plain DuckDB
SQL, as an independent reference implementation for the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quotelens.queries import (
    benchmarks,
    market,
    models,
    prices,
    quotes,
    runs,
    suppliers,
)

AREAS = (market, quotes, benchmarks, prices, suppliers, models, runs)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
