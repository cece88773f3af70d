"""Discovery and lookup of named queries."""

import dataclasses
import inspect
from collections.abc import Callable
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from lanegauge.plans import (
    bulletins,
    index,
    loading,
    modelling,
    quality,
    rates,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return every query in the library, keyed by name."""
    return discover_queries(
        loading, quality, index, bulletins, rates, modelling, streams
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the functions defined in the given query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }


def with_thresholds(query: Query, overrides: dict[str, object]) -> Query:
    """Return the query with the given threshold overrides applied to its default ``rules``.

    Raises:
        ValueError: If an override names a threshold that the query does not have.
    """
    if not overrides:
        return query
    rules_param = inspect.signature(query).parameters.get("rules")
    if unknown_names := [
        name
        for name in overrides
        if not (rules_param and hasattr(rules_param.default, name))
    ]:
        raise ValueError(
            f"{query.__name__} has no threshold {', '.join(unknown_names)}"
        )
    return partial(query, rules=dataclasses.replace(rules_param.default, **overrides))
