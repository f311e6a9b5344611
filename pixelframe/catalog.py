"""Discover jobs that take a data directory so the CLI can list and run them."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pixelframe.plans.evaluation import comparison, metrics
from pixelframe.plans.modelling import classification, experiments, stored_forests
from pixelframe.plans.preparation import features, images, ingest, profiles
from pixelframe.streaming import backfills

_MODULES = (
    classification,
    ingest,
    images,
    features,
    profiles,
    stored_forests,
    experiments,
    metrics,
    comparison,
    backfills,
)


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _is_job(function, module)
    }


def _is_job(function: Callable, module: object) -> bool:
    signature = inspect.signature(function)
    return (
        inspect.getmodule(function) is module
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == DataFrame.__name__
    )
