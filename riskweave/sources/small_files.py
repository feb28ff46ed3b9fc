"""Repartition files that are too small for Spark to split, to increase parallelism."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskweave.storage.files import Files

# Payloads compress well and are slow to parse, so even this little data on disk justifies a separate task.
MIN_BYTES_PER_TASK = 128 * 1024
SMALL_BYTES_PER_CORE = 2 * 1024 * 1024


def repartition_small_file(
    rows: DataFrame, path: str, row_id: Sequence[str]
) -> DataFrame:
    """Repartition ``rows`` across cores if ``path`` is a single small file; otherwise return them unshuffled."""
    fs = Files(rows.sparkSession)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if not fs.is_file(path) or fs.size(path) > num_cores * SMALL_BYTES_PER_CORE:
        return rows
    num_partitions = min(num_cores, fs.size(path) // MIN_BYTES_PER_TASK)
    return rows.repartition(num_partitions, *row_id) if num_partitions > 1 else rows
