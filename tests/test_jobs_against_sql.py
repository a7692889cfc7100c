"""Verify that every job with a reference SQL query returns the same result as that query."""

import pytest

from tests.builders import get_physical_plan
from tests.comparison import assert_same_table, run_sql
from tillhouse.plans import sql
from tillhouse.plans.catalog import discover_jobs

COSTLY_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", sql.list_statement_names())
def test_job_matches_reference_sql(spark, data_dir, name):
    result = discover_jobs()[name](spark, data_dir)
    expected = run_sql(data_dir, sql.load_statement(name))
    assert expected.num_rows > 0
    assert_same_table(result, expected)
    plan = get_physical_plan(result)
    assert not [operator for operator in COSTLY_OPERATORS if operator in plan]
