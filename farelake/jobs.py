"""Job discovery. A job is an end-to-end function that takes a SparkSession and a directory of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = (
    "analytics",
    "audits",
    "ingest",
    "models",
    "plans",
    "serving",
    "sources",
    "store",
    "streaming",
)


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


def discover_jobs() -> dict[str, Job]:
    """Return all trip jobs by name: the functions whose required parameters are exactly ``spark`` and ``data_dir``."""
    packages = [importlib.import_module(f"farelake.{name}") for name in JOB_PACKAGES]
    module_names = [
        info.name
        for pkg in packages
        for info in pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
    ]
    return {
        name: func
        for module_name in module_names
        for name, func in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        )
        if func.__module__ == module_name and _is_job(func)
    }


def purpose(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
