"""Monitoring of streaming queries for dropped late data."""

import logging

from pyspark.sql.streaming import StreamingQuery

logger = logging.getLogger(__name__)


class MonitoredQuery:
    """Wraps a running query and logs a warning when the watermark drops late rows, which Spark does silently."""

    def __init__(self, query: StreamingQuery):
        self.query = query
        self._checked_batch = -1

    def wait(self, seconds: int) -> bool:
        """Wait up to ``seconds`` and return whether the query has terminated. Raise its error if it failed."""
        terminated = self.query.awaitTermination(seconds)
        last_progress = self.query.lastProgress
        # An idle query also reports progress, using the ID of a batch that has not run yet.
        has_run = last_progress and "addBatch" in last_progress.durationMs
        if (
            has_run
            and last_progress.stateOperators
            and last_progress.batchId > self._checked_batch
        ):
            is_next_batch = last_progress.batchId == self._checked_batch + 1
            for progress in (
                [last_progress] if is_next_batch else self.query.recentProgress
            ):
                dropped_count = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                if dropped_count and progress.batchId > self._checked_batch:
                    logger.warning(
                        "%s dropped at least %d rows as too late",
                        progress.name,
                        dropped_count,
                    )
            self._checked_batch = last_progress.batchId
        return terminated
