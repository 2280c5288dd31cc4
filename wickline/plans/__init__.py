"""Predefined analyses. Each plan takes a SparkSession and a directory of input tables, and returns a DataFrame.

Plans that write data use scratch space and never modify their input. To persist the output,
call the underlying job with your own lake or output directory.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in each subpackage, keyed by name."""
    packages = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if module_info.ispkg
    )
    return {
        name: plan
        for package in packages
        for name, plan in vars(package).items()
        if inspect.isfunction(plan)
        and plan.__module__ == package.__name__
        and not name.startswith("_")
    }
