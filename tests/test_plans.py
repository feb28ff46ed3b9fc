"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from riskweave.operators import decode
from riskweave.operators.customers import get_latest_birth_years
from riskweave.operators.skew import prefilter_by_keys
from riskweave.plans import decoding, matching
from riskweave.sources import small_files
from riskweave.sources.recording import Recording
from riskweave.streaming.joins import stage_birth_years, join_exported_birth_year


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_each_payload_is_parsed_once_regardless_of_filters(spark, awkward_dir, plan_of):
    recording = Recording(spark, awkward_dir)
    assert (
        plan_of(decode.readings(recording.risk).filter("score > 0")).count("from_json(")
        == 1
    )
    assert plan_of(get_latest_birth_years(recording.store)).count("from_json(") == 2


def test_decoding_reads_only_payload_column_and_does_not_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(decoding.customer_birth_years(spark, awkward_dir))
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert "Exchange" not in plan


def test_timestamp_filter_is_pushed_down_through_parser(spark, awkward_dir, plan_of):
    recent_df = decode.readings(Recording(spark, awkward_dir).risk).filter(
        F.col("msg_ts") > "2024-03-01"
    )
    assert re.search(r"PushedFilters: \[[^]]*GreaterThan\(msg_ts", plan_of(recent_df))


def test_events_are_not_shuffled_when_customers_are_broadcast(
    spark, awkward_dir, plan_of
):
    plan = plan_of(matching.risk_by_birth_year(spark, awkward_dir))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_join_is_salted_above_broadcast_threshold(
    spark, awkward_dir, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100")
    plan = plan_of(matching.risk_by_birth_year(spark, awkward_dir))
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(customer#\d+, _share", plan)


def test_salted_join_reads_events_from_source_without_staging(
    spark, awkward_dir, as_if_large
):
    input_files = set(matching.unmatched_risk_events(spark, awkward_dir).inputFiles())
    assert set(Recording(spark, awkward_dir).risk.inputFiles()) <= input_files


def test_small_batch_does_not_shuffle_export_above_broadcast_threshold(
    spark, recorded_dir, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", "5k")
    birth_years = stage_birth_years(Recording(spark, recorded_dir).export)
    batch_df = birth_years.rows.limit(30).selectExpr(
        "customer", "0 AS partition_id", "0 AS msg_offset"
    )
    assert not birth_years.fits_broadcast
    assert "PushedFilters: [In(customer" in plan_of(
        prefilter_by_keys(birth_years.rows, batch_df, "customer")
    )
    enriched_df = join_exported_birth_year(batch_df, birth_years, "inner")
    assert "Exchange hashpartitioning" not in plan_of(enriched_df)
    assert enriched_df.count() == 30


def test_only_single_small_file_is_repartitioned_before_parsing(
    spark, recorded_dir, plan_of, monkeypatch
):
    has_multiple_cores = spark.sparkContext.defaultParallelism > 1
    assert (
        "Exchange" in plan_of(Recording(spark, recorded_dir).risk)
    ) == has_multiple_cores
    monkeypatch.setattr(small_files, "SMALL_BYTES_PER_CORE", 100)
    assert "Exchange" not in plan_of(Recording(spark, recorded_dir).risk)
