"""Job discovery. Jobs are the public functions of each package's ``jobs`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "loads",
    "audits",
    "matching",
    "reports",
    "streaming",
    "graphs",
    "sketches",
    "models",
)

# A job takes a SparkSession and a data directory, followed by options.
Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all warehouse jobs keyed by name, in package order."""
    modules = [import_module(f"playmart.{package}.jobs") for package in PACKAGES]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
