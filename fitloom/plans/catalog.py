"""Registry of the jobs available from the command line."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job[J: Callable[..., DataFrame]](function: J) -> J:
    """Register a function as a job and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all batch and streaming jobs and return them keyed by name."""
    for package in map(importlib.import_module, ("fitloom.plans", "fitloom.streaming")):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
