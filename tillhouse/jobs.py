"""Job registration and discovery, used by the CLI and the tests."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
SomeJob = TypeVar("SomeJob", bound=Job)

JOB_PACKAGES = ("tillhouse.plans", "tillhouse.streaming")

_job_registry: dict[str, Job] = {}


def job(function: SomeJob) -> SomeJob:
    """Register a function that takes ``(spark, data_dir)`` as a job, and return it unchanged.

    Any other parameters must have defaults and are exposed as CLI options.
    """
    _job_registry[function.__name__] = function
    return function


@cache
def import_jobs() -> None:
    """Import all job modules, which registers their jobs and the tables they declare."""
    for package in JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)


def get_all_jobs() -> dict[str, Job]:
    """Return all registered jobs, keyed by name and sorted by module."""
    import_jobs()
    return dict(sorted(_job_registry.items(), key=lambda item: item[1].__module__))


def get_equivalent_sql(function: Job) -> str | None:
    """Return the job's equivalent DuckDB query, or None if it cannot be expressed in SQL."""
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
