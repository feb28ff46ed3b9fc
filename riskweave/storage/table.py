"""A versioned Parquet table with atomic, crash-safe updates.

Plain Parquet cannot be overwritten while it is being read, and a crash during an overwrite loses data. Each
change therefore writes only the affected partitions to a new folder, then publishes a small commit file
that lists the active folders::

    <path>/table_version=7-<random>/riskDate=2024-02-03/part-....parquet
    <path>/_commits/0000000007.json

Concurrent writers are not supported.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, ClassVar, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.session import get_shuffle_partitions
from riskweave.storage.files import SUPERSEDED_MARKER, Files, OwnFolder
from riskweave.storage.workspace import stage

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Metadata to store with a commit, or a function that builds it from the number of rows written.
CommitMetadata = Mapping[str, Any] | Callable[[int], Mapping[str, Any]] | None


@dataclass(frozen=True)
class Load:
    """An idempotency key for a change. Numbers increase monotonically within a series."""

    series: str
    number: int = 0


@dataclass(frozen=True)
class ValuePartitioning:
    """Partitioning by the value of a date or integer column, or of a named expression."""

    name: str
    expression: Column | None = None

    @property
    def key(self) -> Column:
        """The partition key expression."""
        return F.col(self.name) if self.expression is None else self.expression

    def value(self, _num_buckets: int) -> Column:
        """Return the partition value of each row."""
        return self.key


@dataclass(frozen=True)
class HashPartitioning:
    """Hash bucketing by key. The bucket count is the session's shuffle partition count at the table's first write.

    It uses Spark's shuffle hash function, so repartitioning by the key puts each bucket in a single task.
    """

    key: str
    name: ClassVar[str] = "bucket"

    def value(self, num_buckets: int) -> Column:
        """Return the bucket number of each row."""
        return F.pmod(F.hash(self.key), F.lit(num_buckets))


@dataclass(frozen=True)
class _Commit:
    schema: dict[str, Any]
    buckets: int
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, files: Files, path: str) -> Self | None:
        latest_version = files.last_version(lambda version: cls.file(path, version))
        return (
            cls(**files.read_json(cls.file(path, latest_version)))
            if latest_version
            else None
        )

    @staticmethod
    def file(path: str, version: int) -> str:
        return f"{path}/_commits/{version:010}.json"

    def versions(self) -> set[str]:
        return {version for versions in self.folders.values() for version in versions}


class Table:
    """A versioned Parquet table, which is empty until its first commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: ValuePartitioning | HashPartitioning | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._layout = partitioning
        self._files = Files(spark)
        self._written: list[OwnFolder] = []
        empty_commit = _Commit(
            self.schema.jsonValue(), buckets=get_shuffle_partitions(spark)
        )
        self._commit = _Commit.latest(self._files, self.path) or empty_commit

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a committed table exists at the path."""
        return Files(spark).exists(_Commit.file(path, 1))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table for reading."""
        commit = _Commit.latest(Files(spark), path)
        if commit is None:
            raise FileNotFoundError(f"There is no table at {path}")
        return cls(spark, path, StructType.fromJson(commit.schema))

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        return self._commit.version

    @property
    def partitions(self) -> list[str]:
        """The names of the non-empty partitions."""
        return list(self._commit.folders)

    @property
    def notes(self) -> Mapping[str, Any]:
        """The metadata stored with the current commit."""
        return self._commit.notes

    def has_loaded(self, load: Load | None) -> bool:
        """Return whether the load has already been applied."""
        return (
            load is not None and self._commit.loads.get(load.series, -1) >= load.number
        )

    def partition_name(self) -> Column:
        """Return each row's partition name, in the format accepted by :meth:`read` and :meth:`rewrite`."""
        if self._layout is None:
            return F.lit("")
        value = self._layout.value(self._commit.buckets).cast("string")
        return F.concat(
            F.lit(f"{self._layout.name}="), F.coalesce(value, F.lit(_NULL_PARTITION))
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        folders = self._folders(self.partitions if partitions is None else partitions)
        reader = self.spark.read.schema(self.schema)
        if folders:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def append(
        self, rows: DataFrame, load: Load | None = None, notes: CommitMetadata = None
    ) -> None:
        """Append rows without rewriting existing files."""
        self.rewrite((), rows, load, notes)

    def replace(
        self, rows: DataFrame, load: Load | None = None, notes: CommitMetadata = None
    ) -> None:
        """Overwrite the whole table with ``rows``."""
        self.rewrite(self.partitions, rows, load, notes)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        load: Load | None = None,
        notes: CommitMetadata = None,
    ) -> None:
        """Merge changes into the affected partitions, using ``combine`` to reduce existing and new rows per key.

        A single shuffle on the partition key serves both the aggregation and the write, so the changes must be
        pre-aggregated to a few rows per key.
        """
        if not self.has_loaded(load):
            changes, affected_partitions = self._with_touched(changes)
            union_df = self.read(affected_partitions).unionByName(
                changes, allowMissingColumns=True
            )
            merged_df = combine(
                union_df.repartition(self._commit.buckets, self._layout.key)
            )
            self.rewrite(affected_partitions, merged_df, load, notes, shuffle=False)

    def upsert(self, changes: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert the changes, replacing existing rows with the same key. Key comparison is null-safe."""
        changes, affected_partitions = self._with_touched(changes)
        if affected_partitions:
            existing_df = self.read(affected_partitions)
            join_condition = [
                existing_df[name].eqNullSafe(changes[name]) for name in key_cols
            ]
            changes = existing_df.join(
                changes, join_condition, "left_anti"
            ).unionByName(changes)
        self.rewrite(affected_partitions, changes)

    def rewrite(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        load: Load | None = None,
        notes: CommitMetadata = None,
        shuffle: bool = True,
    ) -> None:
        """Drop the given partitions, add ``rows`` and store ``notes`` in one atomic commit.

        Pass ``shuffle=False`` if the rows are already clustered by partition.
        """
        if self.has_loaded(load):
            return
        old_commit = self._commit
        dropped_partitions = set(partitions)
        target = OwnFolder(
            self.spark, self.path, f"table_version={old_commit.version + 1}"
        )
        folders = {
            name: versions
            for name, versions in old_commit.folders.items()
            if name not in dropped_partitions
        }
        observation = Observation()
        if callable(notes):
            rows = rows.observe(observation, F.count("*").alias("rows"))
        for name in self._write(rows, target.path, shuffle):
            folders[name] = [*folders.get(name, []), target.name]
        if callable(notes):
            notes = notes(observation.get["rows"])
        loads = (
            {**old_commit.loads, load.series: load.number} if load else old_commit.loads
        )
        new_commit = replace(
            old_commit,
            version=old_commit.version + 1,
            folders=folders,
            loads=loads,
            notes=notes or old_commit.notes,
        )
        self._files.create_json(
            _Commit.file(self.path, new_commit.version), asdict(new_commit)
        )
        self._commit = new_commit
        self._written.append(target)
        # Retain the previous version for in-flight readers.
        self._remove_own_folders(keep=old_commit.versions() | new_commit.versions())

    def superseded_folders(self) -> list[str]:
        """List folders that are still on disk but no longer part of the table, for a retention job to delete."""
        archived = [
            f"{SUPERSEDED_MARKER}/{name}"
            for name in self._files.names(f"{self.path}/{SUPERSEDED_MARKER}")
        ]
        return [
            f"{self.path}/{name}"
            for name in [*archived, *map("/".join, self._outdated())]
        ]

    def tidy(self) -> None:
        """Clean up stale partitions so plain Parquet readers see only current rows. Reads of older versions must be finished.

        Stale partitions created by this writer are deleted. Those from previous runs are moved to ``_superseded``.
        """
        owned_folders = {folder.name: folder for folder in self._written}
        for version, partition in self._outdated():
            if version in owned_folders:
                owned_folders[version].remove(partition)
            else:
                relative_path = f"{version}/{partition}"
                self._files.publish(
                    f"{self.path}/{relative_path}",
                    f"{self.path}/{SUPERSEDED_MARKER}/{relative_path}",
                )

    def _outdated(self) -> list[tuple[str, str]]:
        return [
            (version, partition)
            for version in self._files.names(self.path)
            if version.startswith("table_version=")
            for partition in self._partitions_in(f"{self.path}/{version}")
            if version not in self._commit.folders.get(partition, [])
        ]

    def _with_touched(self, changes: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the changes, staged if needed to avoid recomputation, and the partitions that may hold matching rows."""
        if not self.partitions:
            return changes, []
        staged = stage(changes, touched=F.collect_set(self.partition_name()))
        return staged.rows, staged.measures["touched"]

    def _write(self, rows: DataFrame, folder: str, shuffle: bool) -> list[str]:
        rows = rows.select(
            *(F.col(column.name).cast(column.dataType) for column in self.schema)
        )
        if self._layout is None:
            rows.write.parquet(folder)
        else:
            partition_col = self._layout.name
            output_df = rows.withColumn(
                partition_col, self._layout.value(self._commit.buckets)
            )
            # Rebalancing avoids small files while still splitting partitions that are too large for one task.
            (
                output_df.hint("rebalance", partition_col) if shuffle else output_df
            ).write.partitionBy(partition_col).parquet(folder)
        return self._partitions_in(folder)

    def _partitions_in(self, folder: str) -> list[str]:
        """List the partitions in a version folder. Top-level files form a single partition with an empty name."""
        return sorted(
            {name if "=" in name else "" for name in self._files.names(folder)}
        )

    def _folders(self, partitions: Collection[str]) -> list[str]:
        versions_by_partition = self._commit.folders
        return [
            f"{self.path}/{version}/{name}"
            for name in partitions
            for version in versions_by_partition.get(name, [])
        ]

    def _remove_own_folders(self, keep: set[str]) -> None:
        for folder in self._written:
            if folder.name not in keep:
                folder.remove()
        self._written = [folder for folder in self._written if folder.name in keep]
