"""Compare each built-in query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from earshot.queries.index import all_queries, result_sql
from tests.support import assert_matches_sql, collect_rows

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if result_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


class ConcurrentQueryRunner:
    """Run a test class's selected queries concurrently, since scheduling overhead dominates on small tables."""

    tables = None
    settings = {}

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, request):
        return request.getfixturevalue(cls.tables)

    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, configured, data_dir):
        def run_query(name):
            result = QUERIES[name](spark, data_dir)
            return result.columns, collect_rows(result)

        query_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        with configured(cls.settings), ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(run_query, name) for name in query_names}

    @pytest.mark.parametrize("name", WITH_SQL)
    def test_result_matches_reference_sql(self, runs, data_dir, name):
        assert_matches_sql(*runs[name].result(), result_sql(QUERIES[name]), data_dir)


class TestSampleTables(ConcurrentQueryRunner):
    tables = "medium_dir"


class TestAwkwardTablesWithoutBroadcasts(ConcurrentQueryRunner):
    tables = "awkward_dir"
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

    @pytest.mark.parametrize("name", WITHOUT_SQL)
    def test_result_has_rows_and_finite_numbers(self, runs, name):
        _, rows = runs[name].result()
        assert rows
        assert all(
            abs(value) < float("inf")
            for row in rows
            for value in row
            if isinstance(value, float)
        )


class TestEmptyTables(ConcurrentQueryRunner):
    tables = "empty_dir"

    @pytest.mark.parametrize("name", WITHOUT_SQL)
    def test_only_forecast_returns_rows(self, runs, name):
        _, rows = runs[name].result()
        assert len(rows) == (168 if name == "hourly_plays_forecast" else 0)
