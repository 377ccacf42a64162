"""Query discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from fencerow import plans, streaming

Query = Callable[..., DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir, ...) -> DataFrame`` query functions, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_query(member) and member.__module__ == module_info.name:
                    queries[name] = member
    return queries


def get_query_description(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def requires_work_dir(query: Query) -> bool:
    """Return whether a query's third parameter is a directory for tables, models or checkpoints."""
    return _parameter_names(query)[2:] in (["output_dir"], ["work_dir"])


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith(("_", "read_"))
        and _parameter_names(member)[:2] == ["spark", "data_dir"]
        and inspect.signature(member).return_annotation == "DataFrame"
    )


def _parameter_names(function: Query) -> list[str]:
    return list(inspect.signature(function).parameters)
