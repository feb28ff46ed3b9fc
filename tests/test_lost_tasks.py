"""Tests that results stay correct when source tasks fail after emitting their rows and are retried."""

import pytest
from pyspark import TaskContext

from riskweave.catalog import QUERIES
from riskweave.sources.topics import FolderTopic
from tests.compare import assert_same_rows, run_reference_query
from tests.side_by_side import run_in_parallel

# One representative query for each way of writing output, collecting metrics or managing state.
QUERY_NAMES = [
    "risk_score_feed",
    "risk_result_feed",
    "risk_event_landing",
    "stream_dedup_events",
    "store_change_routing",
    "stream_smoothed_score",
    "stream_customer_board",
    "risk_by_birth_year",
    "risk_join_as_of",
    "heavy_customers",
    "risk_event_rejects",
]


def with_one_task_failure(read_fn):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def read_with_failure(*args):
        df = read_fn(*args)
        return df.mapInArrow(fail_first_attempt, df.schema)

    return read_with_failure


class TestWithEveryReadingTaskRunTwice:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, awkward_dir, hard_settings):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                FolderTopic, "stream", with_one_task_failure(FolderTopic.stream)
            )
            patch.setattr(
                FolderTopic, "backlog", with_one_task_failure(FolderTopic.backlog)
            )
            return run_in_parallel(
                request,
                lambda spark, name: QUERIES[name](spark, awkward_dir).toArrow(),
                hard_settings,
            )

    @pytest.mark.parametrize("name", QUERY_NAMES)
    def test_matches_reference_query(self, results, awkward_dir, name):
        assert_same_rows(results[name].result(), run_reference_query(name, awkward_dir))
