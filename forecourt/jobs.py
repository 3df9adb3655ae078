"""Job discovery. A job is a public function that takes (spark, data_dir, ...) and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

_JOB_PACKAGES = (
    "plans",
    "quality",
    "reports",
    "matching",
    "learning",
    "incremental",
    "streaming",
    "recipes",
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for package in (
        importlib.import_module(f"forecourt.{name}") for name in _JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_public = (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and name[0] != "_"
                )
                if is_public and _is_job(member):
                    jobs[name] = member
    return jobs
