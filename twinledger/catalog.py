"""Job discovery for the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from twinledger import jobs, plans, streaming

_JOB_SIGNATURES = (["spark", "source"], ["spark", "data_dir"])


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public functions that take a SparkSession and a table source, keyed by name."""
    jobs_by_name = {}
    for package in (plans, jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name.endswith("_sql"):
                continue
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_public_function = (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                )
                if (
                    is_public_function
                    and list(inspect.signature(member).parameters)[:2]
                    in _JOB_SIGNATURES
                ):
                    jobs_by_name[name] = member
    return jobs_by_name
