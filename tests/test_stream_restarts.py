"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries, restarts and crashes."""

from pathlib import Path

import pytest

from riskweave.catalog import STREAM_JOBS
from riskweave.sources.recording import Recording
from riskweave.streaming.feeds import ConsoleFeed
from riskweave.streaming.job import Inputs
from riskweave.streaming.sinks import FolderSink
from tests.compare import assert_same_rows, run_reference_query
from tests.side_by_side import run_in_parallel

NUM_DELIVERIES = 3


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest commit file to simulate a crash between the sink write and the checkpoint commit."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def run_with_restarts(spark, job_class, recording, folder: Path):
    """Restart the job for each delivery, simulate a crash after the second, and return the final result."""
    sink_args = (
        [FolderSink(str(folder / "sink"))] if issubclass(job_class, ConsoleFeed) else []
    )
    for delivery_index in range(NUM_DELIVERIES):
        data_dir = recording.write(folder / "data", delivery_index, of=NUM_DELIVERIES)
        job = job_class(
            spark,
            Inputs.of(Recording(spark, data_dir)),
            str(folder / "job"),
            *sink_args,
        )
        job.drain()
        if delivery_index == 1:
            delete_last_commit(job.checkpoint())
    job.finish()
    return job.result().toArrow()


class TestLateDataRestartsAndBatchReplay:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, awkward, hard_settings, tmp_path_factory):
        folder = tmp_path_factory.mktemp("restarts")
        settings = hard_settings | {
            "spark.sql.shuffle.partitions": "4",
            # Disable watermark-only micro-batches so the replayed batch is guaranteed to have input and output.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        return run_in_parallel(
            request,
            lambda spark, name: run_with_restarts(
                spark, STREAM_JOBS[name], awkward, folder / name
            ),
            settings,
        )

    @pytest.mark.parametrize("name", STREAM_JOBS)
    def test_matches_reference_query(self, results, awkward_dir, name):
        expected = run_reference_query(name, awkward_dir)
        assert expected.num_rows
        assert_same_rows(results[name].result(), expected)
