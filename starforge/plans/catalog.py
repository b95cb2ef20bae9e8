"""Discovery of standalone jobs, which need only a directory of source tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starforge import plans

Job = Callable[[SparkSession, str], DataFrame]


def standalone_jobs() -> dict[str, Job]:
    """Return all functions in `starforge.plans` that take `(spark, source_dir)`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "source_dir",
            ]:
                jobs[name] = function
    return dict(sorted(jobs.items()))
