"""Registry of runnable jobs.

A job is a function `(spark, data_dir, ...)` that returns its result as a DataFrame. Jobs that write
output take `out_dir` as the next argument; their other options are keyword-only.
"""

import importlib
import pkgutil
from collections.abc import Callable
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame

# Jobs never use the system date, so reruns are reproducible. Scheduled runs pass an explicit run date.
DEFAULT_RUN_DATE = date(2018, 1, 1)

Job = Callable[..., DataFrame]
_AnyJob = TypeVar("_AnyJob", bound=Job)
_JOBS: dict[str, Job] = {}


class CheckFailed(RuntimeError):
    """A job's result failed a consistency check and was not published."""


def job(function: _AnyJob) -> _AnyJob:
    """Register a function as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    for package in map(
        importlib.import_module, ("terraloom.plans", "terraloom.streaming")
    ):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
