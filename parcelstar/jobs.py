"""Discovery of the jobs that run on a directory of Parquet tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "plans",
    "quality",
    "incremental",
    "streaming",
    "reports",
    "geography",
    "models",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``queries`` functions by name. Each takes a session and table directory."""
    modules = [import_module(f"parcelstar.{package}.queries") for package in PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
