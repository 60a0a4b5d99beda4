"""Job discovery: a job is a public function that takes ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadlens import graph, ingest, models, plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in the order of the packages and modules that define them."""
    jobs = {}
    for package in (plans, ingest, streaming, graph, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, obj in vars(importlib.import_module(module_info.name)).items():
                if (
                    _is_job(obj)
                    and obj.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = obj
    return jobs


def _is_job(obj: object) -> bool:
    if not inspect.isfunction(obj):
        return False
    return list(inspect.signature(obj).parameters) == ["spark", "data_dir"]
