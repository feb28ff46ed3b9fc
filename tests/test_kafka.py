"""Tests for the Kafka source and sink, using a fake in place of the Kafka connector."""

import inspect
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql.streaming import DataStreamWriter

from riskweave.cli import main
from riskweave.sources.topics import FolderTopic, KafkaTopic, open_topic
from riskweave.streaming.sinks import FolderSink, open_sink
from tests.compare import to_sorted_rows
from tests.made_up import change, event, member
from tests.stand_in_kafka import FakeKafkaDataSource, read_messages, send

# The broker hostnames are placeholders.
ADDRESS = "kafka://one.example:9092,two.example:9092/risk-events"
CONNECTION_OPTIONS = {
    "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
    "kafka.security.protocol": "SSL",
}
CONNECTOR_ROW_SQL = """
    SELECT binary('k') AS key, binary('v') AS value, 'risk-events' AS topic, 3 AS partition, 7L AS offset,
        TIMESTAMP '2024-01-01' AS timestamp, 0 AS timestampType
"""


@pytest.mark.parametrize(
    ("method", "reader"), [("stream", "readStream"), ("backlog", "read")]
)
def test_source_subscribes_to_topic_from_earliest_offset(spark, method, reader):
    captured_options = {}

    def fake_load(**options):
        captured_options.update(options)
        return spark.sql(CONNECTOR_ROW_SQL)

    topic = open_topic(ADDRESS, {"kafka.security.protocol": "SSL"})
    messages_df = getattr(topic, method)(
        SimpleNamespace(**{reader: SimpleNamespace(load=fake_load)})
    )
    assert captured_options == {
        "format": "kafka",
        "subscribe": "risk-events",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "1000000",
        **CONNECTION_OPTIONS,
    }
    assert messages_df.columns == [
        "partition_id",
        "msg_offset",
        "msg_ts",
        "msg_key",
        "msg_value",
    ]
    assert to_sorted_rows(messages_df) == [(3, 7, datetime(2024, 1, 1), b"k", b"v")]


@pytest.mark.parametrize(
    ("columns", "sent"), [(["key", "value"], ["key", "value"]), (["a", "b"], ["value"])]
)
def test_sink_publishes_to_configured_topic(spark, monkeypatch, columns, sent):
    captured_options = {}
    monkeypatch.setattr(
        DataStreamWriter,
        "format",
        lambda writer, name: captured_options.update(format=name) or writer,
    )
    monkeypatch.setattr(
        DataStreamWriter,
        "options",
        lambda writer, **options: captured_options.update(options) or writer,
    )
    stream_df = spark.readStream.format("rate").load().toDF(*columns)
    writer = open_sink(ADDRESS, {"kafka.security.protocol": "SSL"}).writer(stream_df)
    assert captured_options == {
        "format": "kafka",
        "topic": "risk-events",
        **CONNECTION_OPTIONS,
    }
    assert writer._df.columns == sent


@pytest.fixture
def command_for(spark, configure, monkeypatch, tmp_path):
    """Return a function that builds CLI arguments to run a job from the fake topics ``risk`` and ``store`` to ``out``."""
    configure("spark.sql.shuffle.partitions", "1")
    cloudpickle.register_pickle_by_value(inspect.getmodule(FakeKafkaDataSource))
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(KafkaTopic, "connector", FakeKafkaDataSource.name())
    broker = "kafka://one.example:9092"
    options = [
        "--risk",
        f"{broker}/risk",
        "--store",
        f"{broker}/store",
        "--kafka-option",
        f"folder={tmp_path}",
    ]
    return lambda job: [
        "stream",
        job,
        *options,
        "--folder",
        f"{tmp_path}/jobs",
        "--sink",
        f"{job}={broker}/out",
    ]


def test_alert_is_published_to_output_topic(command_for, tmp_path):
    send(tmp_path / "risk", "0", [(None, event("a", score)) for score in (4, 3, 2, 1)])
    main([*command_for("stream_decline_alerts"), "--finish"])
    ((_, alert),) = read_messages(tmp_path / "out")
    assert '"from_score":4.0,"score":1.0' in alert


def test_result_feed_runs_end_to_end_and_resumes_after_restart(command_for, tmp_path):
    command = [*command_for("risk_result_feed"), "--until-drained"]
    for batch_index, (event_email, customer_email) in enumerate(
        [("a", "b"), ("b", "a")]
    ):
        send(
            tmp_path / "risk",
            str(batch_index),
            [(None, event(event_email, 8)), (None, "plain text")],
        )
        send(
            tmp_path / "store",
            str(batch_index),
            [(None, change(member(customer_email)))],
        )
        main(command)
    assert sorted(read_messages(tmp_path / "out")) == [
        [
            email,
            f'{{"customer":"{email}","score":8.0,"email":"{email}","birthYear":1950}}',
        ]
        for email in "ab"
    ]


def test_non_kafka_addresses_resolve_to_folders():
    assert open_topic("hdfs://store/risk") == FolderTopic("hdfs://store/risk")
    assert open_sink("results") == FolderSink("results")


@pytest.mark.parametrize(
    "address", ["kafka://host:9092", "kafka:///topic", "host:9092/topic"]
)
def test_incomplete_address_is_rejected(address):
    with pytest.raises(ValueError, match="host:port/topic"):
        KafkaTopic.at(address)
