"""Check every query that has a SQL equivalent against its reference SQL."""

import pytest

from swipelake.queries.catalog import all_queries, get_reference_sql
from tests.comparing import assert_same_rows, plan_of, run_sql

STATED_IN_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


@pytest.mark.parametrize("query", STATED_IN_SQL.values(), ids=STATED_IN_SQL)
def test_query_matches_reference_sql(spark, archive, stored_steps, query):
    columns, expected = run_sql(archive, get_reference_sql(query))
    assert expected, "an empty result would prove nothing"
    result_df = query(spark, archive)
    assert result_df.columns == list(columns)
    assert_same_rows(result_df, expected)
    plan = "".join(map(plan_of, [*stored_steps, result_df]))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", sorted(all_queries().keys() - STATED_IN_SQL.keys()))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_archive, name
):
    assert all_queries()[name](spark, empty_archive).isEmpty()
