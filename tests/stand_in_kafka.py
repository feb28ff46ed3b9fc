"""Fake data source with the options and schema of Spark's Kafka connector. Each topic is a directory of JSON Lines files."""

import json
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

from pyspark.sql import datasource


def read_messages(topic_dir: Path) -> list[list[str | None]]:
    """Return the key and value of each message in a topic."""
    return [
        json.loads(line)
        for file in sorted(topic_dir.iterdir())
        for line in file.read_text().splitlines()
    ]


def send(topic_dir: Path, file_name: str, messages) -> None:
    """Write key-value pairs to a file in a topic. Files are read in name order."""
    topic_dir.mkdir(exist_ok=True)
    (topic_dir / file_name).write_text(
        "".join(f"{json.dumps(message)}\n" for message in messages)
    )


def _read_kafka_rows(options) -> list[tuple]:
    assert (
        options["kafka.bootstrap.servers"] and options["startingOffsets"] == "earliest"
    )
    topic_dir = Path(options["folder"], options["subscribe"])
    timestamp = datetime(2024, 1, 1, tzinfo=UTC)
    return [
        (None, value.encode(), topic_dir.name, 0, offset, timestamp, 0)
        for offset, (_, value) in enumerate(read_messages(topic_dir))
    ]


class _OptionsMixin:
    def __init__(self, options):
        self.options = options


class _FakeBatchReader(_OptionsMixin, datasource.DataSourceReader):
    def read(self, partition):
        return iter(_read_kafka_rows(self.options))


class _FakeStreamReader(_OptionsMixin, datasource.SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        rows = _read_kafka_rows(self.options)
        return iter(rows[start["offset"] :]), {"offset": len(rows)}

    def readBetweenOffsets(self, start, end):
        return iter(_read_kafka_rows(self.options)[start["offset"] : end["offset"]])


class _FakeWriterBase(_OptionsMixin):
    def write(self, rows):
        messages = ((row.asDict().get("key"), row.value) for row in rows)
        send(Path(self.options["folder"], self.options["topic"]), uuid4().hex, messages)
        return datasource.WriterCommitMessage()


class _FakeBatchWriter(_FakeWriterBase, datasource.DataSourceWriter):
    """Writes a batch DataFrame to a topic."""


class _FakeStreamWriter(_FakeWriterBase, datasource.DataSourceStreamWriter):
    """Writes a streaming DataFrame to a topic."""


class FakeKafkaDataSource(datasource.DataSource):
    """File-backed Kafka source and sink. The ``folder`` option sets the root directory for topics."""

    def schema(self):
        position_fields = "topic string, partition int, offset bigint"
        return f"key binary, value binary, {position_fields}, timestamp timestamp, timestampType int"

    def reader(self, schema):
        return _FakeBatchReader(self.options)

    def simpleStreamReader(self, schema):
        return _FakeStreamReader(self.options)

    def writer(self, schema, overwrite):
        return _FakeBatchWriter(self.options)

    def streamWriter(self, schema, overwrite):
        return _FakeStreamWriter(self.options)
