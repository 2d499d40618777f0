"""Job discovery, so that new jobs appear in the CLI without manual registration."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame

from shelfline.streaming.job import StreamJob

Job = Callable[..., DataFrame]

PACKAGES = ("plans", "quality", "history", "reports", "matching", "streaming", "models")


def discover_jobs() -> dict[str, Job]:
    """Return all functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        function.__name__: function
        for function in _iter_package_members(inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def job_description(job: Job | type[StreamJob]) -> str:
    """Return the first line of the job's docstring."""
    return job.__doc__.splitlines()[0]


def job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return the job's parameters after ``spark`` and ``data_dir``, keyed by name."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def discover_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return all concrete streaming job classes, keyed by job name."""
    classes = _iter_package_members(inspect.isclass)
    return {
        job.name: job
        for job in classes
        if issubclass(job, StreamJob) and not inspect.isabstract(job)
    }


def _iter_package_members(predicate: Callable[[Any], bool]) -> Iterator[Any]:
    for package in (importlib.import_module(f"shelfline.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name)).values()
            yield from (
                member
                for member in members
                if predicate(member) and member.__module__ == module_info.name
            )
