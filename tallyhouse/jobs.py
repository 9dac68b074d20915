"""Job registry, built from the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

AREAS = (
    "plans",
    "bronze",
    "silver",
    "quality",
    "kpi",
    "stock",
    "segments",
    "dashboards",
    "streaming",
)


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return an area's jobs by name. Each takes a SparkSession and a directory of extracts, and returns a DataFrame."""
    module = import_module(f"tallyhouse.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}


def accepts_parameter(job: Job, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters
