"""Look up the predefined queries by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from foldcensus.queries import (
    annotation,
    calls,
    embeddings,
    families,
    learning,
    monitoring,
    proteins,
    streams,
    structures,
    validation,
)

_QUERY_MODULES = (
    annotation,
    calls,
    validation,
    structures,
    proteins,
    families,
    embeddings,
    learning,
    monitoring,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in _QUERY_MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
