"""Discovery of the queries that run on a data directory, used by the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "reports",
    "ingest",
    "districts",
    "quality",
    "climate",
    "spatial",
    "streaming",
    "approx",
    "models",
)


def queries(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module by name (default: all)."""
    queries_by_name = {}
    for package in packages or PACKAGES:
        module = import_module(f"skyledger.{package}.queries")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries_by_name[name] = member
    return queries_by_name
