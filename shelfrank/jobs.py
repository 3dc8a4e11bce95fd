"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelfrank.plans import (
    cache,
    datasets,
    end_to_end,
    evaluation,
    event_store,
    features,
    lists,
    merchandising,
    promotion,
    registry,
    repair,
    search,
    serving,
    topic,
    training,
    updating,
)
from shelfrank.streaming import (
    aggregates,
    answers,
    carts,
    consumer,
    model_updates,
    visits,
)

Job = Callable[..., DataFrame]

_MODULES = (
    end_to_end,
    topic,
    consumer,
    event_store,
    repair,
    features,
    aggregates,
    visits,
    carts,
    merchandising,
    datasets,
    training,
    promotion,
    search,
    updating,
    model_updates,
    registry,
    lists,
    evaluation,
    serving,
    answers,
    cache,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find the public functions that take ``(spark, data_dir, ...)`` and return a DataFrame."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function, eval_str=True).return_annotation is DataFrame
    }


JOBS = {name: job for module in _MODULES for name, job in discover_jobs(module).items()}
