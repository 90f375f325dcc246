"""Discovery of the jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linecycle import plans, streaming
from linecycle.sources.schemas import TABLES


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``plans`` that take a SparkSession and return a DataFrame."""
    return {
        job.__name__: job
        for job in _find_public_functions(plans, DataFrame)
        if "spark" in inspect.signature(job).parameters
    }


def discover_streaming_jobs() -> dict[str, Callable[..., StreamingQuery]]:
    """Find the public functions in ``streaming`` that take warehouse table streams and return a StreamingQuery."""
    return {
        job.__name__: job
        for job in _find_public_functions(streaming, StreamingQuery)
        if TABLES.keys() & job.__annotations__
    }


def get_job_summary(job: Callable) -> str:
    """Return the first line of the job's docstring as plain text."""
    return inspect.getdoc(job).partition("\n")[0].replace("``", "")


def _find_public_functions(
    package: ModuleType, return_type: type
) -> Iterator[Callable]:
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if (
                is_module_function
                and not name.startswith("_")
                and member.__annotations__.get("return") is return_type
            ):
                yield member
