"""Discover the built-in jobs: functions that require only a Spark session and the export data directory."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

JOB_PACKAGES = (
    "plans",
    "bronze",
    "silver",
    "gold",
    "live",
    "audits",
    "analytics",
    "models",
)

Job = Callable[[SparkSession, str], DataFrame]


def _is_job(candidate: object) -> bool:
    """Check for a public function with the job signature, excluding the ``exported_*`` readers that share it."""
    if not inspect.isfunction(candidate) or candidate.__name__.startswith(
        ("_", "exported_")
    ):
        return False
    parameters = inspect.signature(candidate).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


def find_jobs() -> dict[str, Job]:
    """Return all jobs in ``JOB_PACKAGES``, keyed by name, in package order."""
    jobs = {}
    for package in (import_module(f"furrowlake.{name}") for name in JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(inspect.getmembers(import_module(module.name), _is_job))
    return jobs


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "`")
