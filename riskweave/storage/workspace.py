"""Staging of intermediate results in shared storage, so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from riskweave.session import broadcast_limit, is_single_node
from riskweave.storage.files import OwnFolder

_BYTES_PER_FIELD = 8
_scratch_path: ContextVar[str | None] = ContextVar("scratch_path", default=None)
_application_folders: dict[str, OwnFolder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Where none is named, a session on a single machine gets a temporary folder that goes with the process.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_node(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="riskweave-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(f"file:{temp_dir}")
    return context.getCheckpointDir()


def allocate_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, deleted when its :func:`scratch` block or the application ends."""
    return OwnFolder(
        spark, _scratch_path.get() or _get_application_folder(spark), prefix
    ).path


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _application_folders:
        _application_folders.setdefault(
            shared_folder, OwnFolder(spark, shared_folder, "application")
        ).remove_at_exit()
    return _application_folders[shared_folder].path


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the data staged within the block on exit. Results must be written out before the block ends."""
    folder = OwnFolder(spark, get_shared_folder(spark), "scratch")
    token = _scratch_path.set(folder.path)
    try:
        yield
    finally:
        _scratch_path.reset(token)
        folder.remove()


@dataclass(frozen=True)
class StagedData:
    """A materialized DataFrame that is cheap to re-read, with the metrics collected while writing it."""

    rows: DataFrame
    path: str
    count: int
    size_bytes: int
    measures: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the uncompressed size is within the session's broadcast threshold."""
        return self.size_bytes <= broadcast_limit(self.rows.sparkSession)

    def renamed(self, *names: str) -> Self:
        """Return a copy with the columns renamed to ``names``."""
        return replace(self, rows=self.rows.toDF(*names))


def stage(rows: DataFrame, path: str | None = None, /, **metrics: Column) -> StagedData:
    """Materialize ``rows`` in the shared folder, or at a new ``path``, and truncate their lineage.

    ``metrics`` are aggregates observed during the write, without an extra pass over the data.
    """
    path = path or allocate_temp_folder(rows.sparkSession, "stage")
    observation = Observation()
    metrics = {
        **metrics,
        "count": F.count("*"),
        "size_bytes": F.sum(_estimate_row_bytes(rows)),
    }
    rows.observe(
        observation, *(value.alias(name) for name, value in metrics.items())
    ).write.parquet(path)
    observed = observation.get
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return StagedData(
        staged_df,
        path,
        observed.pop("count"),
        observed.pop("size_bytes") or 0,
        observed,
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes, assuming a flat schema."""
    fixed_bytes = F.lit(_BYTES_PER_FIELD * (len(rows.columns) + 1))
    variable_length_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    return sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_length_cols),
        fixed_bytes,
    )
