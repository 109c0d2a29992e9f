"""Entry point discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from daybook import plans


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Collect the public functions in ``daybook.plans`` that return a DataFrame, keyed by name."""
    module_names = [
        f"{plans.__name__}.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module_name in module_names
        for name, function in vars(importlib.import_module(module_name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module_name
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }
