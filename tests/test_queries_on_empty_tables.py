"""Check that every query runs on empty tables, as in a new deployment, without producing spurious rows."""

import pytest

from tests.query_columns import COLUMNS
from tests.support import parametrize_queries
from thumbtrace.queries import housekeeping, insights, requests
from thumbtrace.queries.catalog import all_queries

EXPECTED_ROW_COUNTS = {
    housekeeping.provision_tables: 29 + 3,
    requests.policy_mode_matrix: 9,
    insights.feedback_rollup: 1,
}


@parametrize_queries(*all_queries().values())
@pytest.mark.parametrize("data_dir", ["empty"], indirect=True)
def test_query_runs_on_empty_tables(result, query):
    assert len(result) == EXPECTED_ROW_COUNTS.get(query, 0)


def test_expected_columns_are_defined_for_all_queries():
    assert COLUMNS.keys() == all_queries().keys()
