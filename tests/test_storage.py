"""Tests for table storage, staging in the shared folder, and reading text files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from riskweave.session import broadcast_limit
from riskweave.sources.recording import Recording
from riskweave.storage import merged
from riskweave.storage.batches import BatchFolder
from riskweave.storage.loaded import LoadedMessageIndex, build_message_bitmaps
from riskweave.storage.table import HashPartitioning, ValuePartitioning, Load, Table
from riskweave.storage.workspace import scratch, get_shared_folder, stage
from tests.compare import to_sorted_rows

SCHEMA = "day date, total bigint"
OLD, NEW = date(49, 1, 2), date(2024, 1, 1)


def open_totals_table(spark, path) -> Table:
    return Table(spark, str(path), SCHEMA, ValuePartitioning("day"))


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("total").alias("total"))


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    table = open_totals_table(spark, tmp_path)
    assert table.read().isEmpty()
    table.merge(
        spark.createDataFrame([(OLD, 1), (NEW, 2), (None, 3)], SCHEMA),
        add_up,
        Load("daily", 0),
    )
    unaffected_files = table.read([f"day={OLD}"]).inputFiles()
    for _ in range(2):
        open_totals_table(spark, tmp_path).merge(
            spark.createDataFrame([(NEW, 10), (None, 10)], SCHEMA),
            add_up,
            Load("daily", 1),
        )

    reopened = Table.open(spark, str(tmp_path))
    assert dict(reopened.read().collect()) == {OLD: 1, NEW: 12, None: 13}
    assert unaffected_files and set(unaffected_files) < set(
        reopened.read().inputFiles()
    )
    assert [Path(folder).name for folder in reopened.superseded_folders()] == [
        f"day={NEW}",
        "day=__HIVE_DEFAULT_PARTITION__",
    ]


def test_merge_writes_one_file_per_bucket_when_shuffle_partitions_change(
    spark, configure, tmp_path
):
    daily_df = spark.range(500, numPartitions=3).selectExpr(
        "date_from_unix_date(int(id)) AS day", "1L AS total"
    )
    for num_partitions in ("4", "7"):
        configure("spark.sql.shuffle.partitions", num_partitions)
        table = Table(spark, str(tmp_path), SCHEMA, HashPartitioning("day"))
        table.merge(daily_df, add_up)
        assert len(table.read().inputFiles()) == 4
    assert to_sorted_rows(table.read().groupBy("total").count()) == [(2, 500)]


def test_merge_on_read_compaction_preserves_totals_and_bounds_file_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "MOST_RECENT_PARTS", 3)
    batch_sizes = [6, 1, 0, 1, 1, 1, 5, 2, 1]
    for batch_id, size in enumerate(batch_sizes):
        daily_df = spark.range(size, numPartitions=1).selectExpr(
            "date_from_unix_date(int(id)) AS day", "1L AS total"
        )
        for _ in range(2):
            table = merged.MergeOnReadTable(spark, str(tmp_path), SCHEMA, "day", add_up)
            table.add(daily_df, Load("stream", batch_id))
        assert len(table.read().inputFiles()) <= 4
    totals = [row.total for row in table.read().orderBy("day").collect()]
    assert totals == [sum(size > day for size in batch_sizes) for day in range(6)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    df = spark.createDataFrame([(NEW, 1)], SCHEMA)
    open_totals_table(spark, tmp_path).replace(df)
    with pytest.raises(SparkRuntimeException):
        open_totals_table(spark, tmp_path).replace(
            df.withColumn("total", F.raise_error("disk full"))
        )
    assert to_sorted_rows(open_totals_table(spark, tmp_path).read()) == [(NEW, 1)]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    df = spark.createDataFrame([(NEW, 1)], SCHEMA)
    first_writer = open_totals_table(spark, tmp_path)
    second_writer = open_totals_table(spark, tmp_path)
    first_writer.append(df)
    with pytest.raises(FileExistsError):
        second_writer.append(df)


def test_writer_deletes_only_its_own_outdated_versions(spark, tmp_path):
    df = spark.createDataFrame([(NEW, 1)], SCHEMA)
    open_totals_table(spark, tmp_path).replace(df)
    second_writer = open_totals_table(spark, tmp_path)
    for _ in range(3):
        second_writer.replace(df)
    versions = sorted(
        folder.name.split("-")[0] for folder in tmp_path.glob("table_version=*")
    )
    assert versions == ["table_version=1", "table_version=3", "table_version=4"]


def test_filtering_against_large_load_history_avoids_shuffle(
    spark, configure, tmp_path
):
    def make_messages(start: int, end: int):
        return spark.range(start, end).selectExpr(
            "id % 2 AS partition_id", "id + id % 2 * 1000000 AS msg_offset"
        )

    table = open_totals_table(spark, tmp_path)
    loaded_index = LoadedMessageIndex(table)
    table.append(
        table.read(),
        notes=loaded_index.notes_with(build_message_bitmaps(make_messages(0, 100_000))),
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    unseen_df = loaded_index.unseen(make_messages(99_900, 100_100))
    assert (
        "hashpartitioning"
        not in unseen_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_sorted_rows(unseen_df) == to_sorted_rows(make_messages(100_000, 100_100))


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    folder = BatchFolder(spark, f"{tmp_path}/out", SCHEMA)
    df = spark.createDataFrame([(NEW, 1)], SCHEMA)
    assert folder.read().isEmpty()
    with pytest.raises(SparkRuntimeException):
        folder.append(df.withColumn("total", F.raise_error("disk full")), 0)
    assert folder.read().isEmpty()
    for batch_id, total in ((0, 1), (0, 2), (1, 3)):
        folder.append(df.withColumn("total", F.lit(total)), batch_id)
    assert to_sorted_rows(folder.read()) == [(NEW, 1), (NEW, 3)]


def test_staged_data_is_written_to_shared_folder_and_deleted_on_scratch_exit(spark):
    with scratch(spark):
        staged = stage(spark.range(5), most=F.max("id"))
        assert (staged.count, staged.measures) == (5, {"most": 4})
        assert Path(staged.path).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert Path(staged.path).exists()
    assert not Path(staged.path).exists()


def test_broadcast_check_counts_uncompressed_bytes(spark, configure):
    assert not stage(
        spark.range(70).select(F.repeat(F.lit("a"), 1_000_000).alias("text"))
    ).fits_broadcast
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert stage(
        spark.range(20).select(F.repeat(F.lit("a"), 1_000).alias("text"))
    ).fits_broadcast
    assert not stage(
        spark.range(20).select(F.repeat(F.lit("a"), 1_000_000).alias("text"))
    ).fits_broadcast


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("100", 100), ("100b", 100), ("2k", 2048), ("1GB", 2**30)],
)
def test_broadcast_threshold_parses_size_units(spark, configure, setting, limit):
    configure("spark.sql.autoBroadcastJoinThreshold", setting)
    assert broadcast_limit(spark) == limit


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_archive_lines_are_numbered_in_order_across_file_splits(
    spark, as_if_large, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "300")
    files = {
        "long.jsonl": [f"line {n}" * (n % 3) for n in range(200)],
        "short.jsonl": ["{}"],
    }
    (tmp_path / "risk_archive").mkdir()
    for name, lines in files.items():
        (tmp_path / "risk_archive" / name).write_text("\n".join(lines) + "\n")
    expected = [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
    assert sorted(Recording(spark, str(tmp_path)).archive.collect()) == expected
