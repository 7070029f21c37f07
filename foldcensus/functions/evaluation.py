"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not recompute it.

    Predicate pushdown inlines a projected expression into every pushed filter, but Spark cannot
    push a filter on a generator's output below the generator.
    """
    return explode(array(value))
