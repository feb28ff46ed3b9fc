"""Tests that results are unchanged when every task that reads a table fails after processing and is retried."""

import pytest

from riskweave.llm import queries
from tests.compare import assert_same_rows
from tests.side_by_side import run_in_parallel
from tests.test_lost_tasks import with_one_task_failure

QUERY_NAMES = [
    "source_mix",
    "balanced_shards",
    "approximate_neighbours",
    "exact_top_products",
    "secret_spans",
    "near_duplicate_components",
    "deduplicated_lines",
    "language_predictions",
]


class TestWithEveryReadingTaskRunTwice:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, recorded_dir):
        def run_query(spark, name: str):
            return getattr(queries, name)(spark, recorded_dir).toArrow()

        baseline = run_in_parallel(
            request, run_query, {"spark.sql.shuffle.partitions": "1"}
        )
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                queries, "read_table", with_one_task_failure(queries.read_table)
            )
            return baseline, run_in_parallel(
                request, run_query, {"spark.sql.shuffle.partitions": "3"}
            )

    @pytest.mark.parametrize("name", QUERY_NAMES)
    def test_matches_run_without_failures(self, results, name):
        assert_same_rows(*(futures[name].result() for futures in results))
