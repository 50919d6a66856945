"""Predefined queries over a folder of input tables (see :mod:`linkscore.sources.tables`).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files
take an optional ``output`` folder, which defaults to a new folder in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from linkscore.queries import (
    evaluation,
    folders,
    scoring,
    structure,
    updates,
)

MODULES = (
    folders,
    structure,
    scoring,
    evaluation,
    updates,
)


@dataclass(frozen=True)
class Query:
    """A query function and, if its result is deterministic, its reference SQL."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def writes_files(self) -> bool:
        """Whether the query takes an ``output`` folder."""
        return "output" in inspect.signature(self.run).parameters


def get_query_catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
