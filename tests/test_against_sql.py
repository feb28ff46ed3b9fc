"""Test that every query with an exact result matches its reference SQL statement."""

import pytest

from riskweave.catalog import QUERIES, STREAM_JOBS
from riskweave.sql import load_statements
from tests.compare import assert_same_rows, run_reference_query
from tests.made_up import SyntheticRecording
from tests.side_by_side import run_in_parallel

EXACT_QUERY_NAMES = sorted(QUERIES.keys() & load_statements().keys())


def run_queries(request, data_dir, spark_conf):
    return run_in_parallel(
        request,
        lambda spark, name: QUERIES[name](spark, data_dir).toArrow(),
        spark_conf,
    )


def test_every_sql_statement_has_a_registered_query():
    assert EXACT_QUERY_NAMES == sorted(load_statements())


class TestOnRecordedData:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, recorded_dir):
        return run_queries(request, recorded_dir, {})

    @pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
    def test_matches_sql(self, results, recorded_dir, name):
        expected = run_reference_query(name, recorded_dir)
        assert expected.num_rows
        assert_same_rows(results[name].result(), expected)


class TestOnAwkwardDataWithSplitKeysInAnotherTimeZone:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, awkward_dir, hard_settings):
        return run_queries(request, awkward_dir, hard_settings)

    @pytest.mark.parametrize(
        "name", [name for name in EXACT_QUERY_NAMES if name not in STREAM_JOBS]
    )
    def test_matches_sql(self, results, awkward_dir, name):
        expected = run_reference_query(name, awkward_dir)
        assert expected.num_rows
        assert_same_rows(results[name].result(), expected)


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def empty_dir(cls, tmp_path_factory):
        return SyntheticRecording().write(tmp_path_factory.mktemp("empty"))

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, empty_dir):
        return run_queries(request, empty_dir, {"spark.sql.shuffle.partitions": "1"})

    @pytest.mark.parametrize("name", QUERIES)
    def test_matches_sql_or_is_empty(self, results, empty_dir, name):
        if name in EXACT_QUERY_NAMES:
            assert_same_rows(
                results[name].result(), run_reference_query(name, empty_dir)
            )
        else:
            assert not results[name].result().num_rows
