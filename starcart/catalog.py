"""Registry of predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "ingest",
    "warehouse",
    "quality",
    "analytics",
    "plans",
    "streaming",
    "models",
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"starcart.{package}.queries") for package in PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
