"""Tests that each query with reference SQL matches it and avoids operators that scale poorly."""

import importlib
import importlib.util

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from foldcensus.queries.catalog import all_queries
from tests.comparison import assert_same_rows, run_sql

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture
def explain_stored_steps(monkeypatch):
    """Print the plan before each checkpoint or write, since downstream plans show only a scan."""

    def with_explain(action):
        return lambda df: df.explain() or action(df)

    monkeypatch.setattr(DataFrame, "checkpoint", with_explain(DataFrame.checkpoint))
    monkeypatch.setattr(
        DataFrame, "write", property(with_explain(DataFrame.write.fget))
    )


@pytest.mark.usefixtures("explain_stored_steps")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, capsys, name):
    query = QUERIES_WITH_SQL[name]
    result_df = query(spark, data_dir)
    expected = run_sql(data_dir, get_reference_sql(query))
    assert expected.num_rows
    assert_same_rows(result_df, expected)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
