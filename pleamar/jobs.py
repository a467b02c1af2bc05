"""Discovery of built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "maintenance",
    "history",
    "quality",
    "analytics",
    "streaming",
    "models",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each job package's ``queries`` module, keyed by name."""
    modules = [import_module(f"pleamar.{package}.queries") for package in JOB_PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
