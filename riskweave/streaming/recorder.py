"""Streaming jobs that copy live topics into a recording, the input for reports and batch jobs."""

from pyspark.sql import DataFrame

from riskweave.sources.recording import Recording
from riskweave.streaming.job import AppendJob, Inputs
from riskweave.streaming.sinks import FolderSink


class RiskRecorder(AppendJob):
    """Copies each raw risk message exactly once."""

    name = "record_risk_topic"

    def build(self) -> DataFrame:
        return self.risk


class StoreRecorder(AppendJob):
    """Copies each raw store message exactly once."""

    name = "record_store_topic"

    def build(self) -> DataFrame:
        return self.store


def create_recorders(inputs: Inputs, recording: Recording) -> list[AppendJob]:
    """Create the jobs that keep both topics of a recording up to date, with checkpoints alongside its tables."""
    targets = {RiskRecorder: recording.risk_topic, StoreRecorder: recording.store_topic}
    return [
        job_cls(
            recording.spark,
            inputs,
            f"{recording.folder}/{job_cls.name}",
            FolderSink(topic.path),
        )
        for job_cls, topic in targets.items()
    ]
