"""Discover the jobs that run on an input directory and index them by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from rosterlake import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find all public functions in `plans` and `streaming` that take `(spark, input_dir)`."""
    modules = [
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and parameters(function)[:2] == ["spark", "input_dir"]
    }


def parameters(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
