"""Line-level deduplication backed by an LSM-style index of line hashes, using only built-in Spark functions.

A run is a Parquet table, bucketed and sorted by line hash, that stores each line's document count and the document
that retains it (``keeper``). Each new batch is sort-merge anti-joined with the existing runs to discard hashes that
cannot change the result, and the remainder is written as a level 0 run. When a level is full, its runs are compacted
into a single run at the next level. Runs are read through bucketed joins, so only the new batch's hashes are shuffled.
"""

from dataclasses import asdict, dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.frames import (
    WHITESPACE,
    join_null_safe,
    evaluate_once,
    text_or_empty,
    unique_column_name,
    expand_struct,
)
from riskweave.operators.skew import skew_aware_join
from riskweave.session import get_shuffle_partitions
from riskweave.storage.files import Files, OwnFolder
from riskweave.storage.workspace import allocate_temp_folder, stage

_RUN_SCHEMA = "line_hash binary, n_docs long, keeper long"


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds that determine which lines are duplicates.

    A line is a duplicate if its key has at least ``least_chars`` code points and appears in at least ``least_docs``
    documents. It is retained only in the document with the largest ``doc_id``. The key is the line with leading and
    trailing ASCII whitespace trimmed and A to Z lowercased.
    """

    least_chars: int = 40
    least_docs: int = 5

    def occurrences(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``line_no`` and a 128-bit ``line_hash`` for each long enough line."""
        texts_df = docs_df.select(
            F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
        )
        trimmed_lines = F.transform(
            F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
        )
        lines_df = texts_df.select(
            "doc_id", "text_hash", F.posexplode(trimmed_lines).alias("line_no", "line")
        )
        # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
        is_ascii = F.length("line") == F.octet_length("line")
        dedup_key = F.when(is_ascii, F.lower("line")).otherwise(
            F.translate("line", ascii_uppercase, ascii_lowercase)
        )
        eligible_df = lines_df.filter(F.length("line") >= self.least_chars)
        return eligible_df.withColumn("line_hash", F.unhex(F.md5(dedup_key))).drop(
            "line"
        )


class LineIndex:
    """A persistent index of line hashes, stored as runs in a folder. Reopen it in a later job to add more batches.

    Each batch commits a small manifest listing the current runs, so a crash mid-batch leaves the index unchanged.
    A compacted run is retained for one more batch for in-flight readers. It is then deleted, unless it was written
    by an earlier job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: LineDedupRule = LineDedupRule(),
        runs_per_level: int = 3,
    ):
        if runs_per_level < 2:
            raise ValueError("A level must have room for two runs.")
        self._spark = spark
        self._folder = folder
        self._rule = rule
        self._runs_per_level = runs_per_level
        self._files = Files(spark)
        manifest = {
            "batch": -1,
            "buckets": get_shuffle_partitions(spark),
            "rule": asdict(rule),
            "levels": [],
        }
        self._version = self._files.last_version(self._manifest)
        if self._version:
            manifest = self._files.read_json(self._manifest(self._version))
        if manifest["rule"] != asdict(rule):
            raise ValueError(f"{folder} was built with {manifest['rule']}.")
        self.last_batch: int = manifest["batch"]
        self.levels: list[list[str]] = manifest["levels"]
        self._buckets: int = manifest["buckets"]
        self._own_runs: dict[str, OwnFolder] = {}

    def add(self, batch_id: int, occurrences_df: DataFrame) -> None:
        """Index the lines of documents that were not in any earlier batch. Replaying the last batch is a no-op."""
        if batch_id < self.last_batch:
            raise ValueError(f"Batch {batch_id} comes after batch {self.last_batch}.")
        if batch_id == self.last_batch:
            return
        line_docs_df = occurrences_df.select("line_hash", "doc_id").distinct()
        updates_df = line_docs_df.groupBy("line_hash").agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        for run_df in self._runs():
            duplicates_df = run_df.filter(
                F.col("n_docs") >= self._rule.least_docs
            ).toDF("old_hash", "old_docs", "old_keeper")
            is_redundant = (F.col("line_hash") == F.col("old_hash")) & (
                F.col("keeper") <= F.col("old_keeper")
            )
            updates_df = updates_df.join(
                duplicates_df.hint("merge"), is_redundant, "left_anti"
            )

        levels = self._compacted(self.levels, self._write(updates_df))
        manifest = {
            "batch": batch_id,
            "buckets": self._buckets,
            "rule": asdict(self._rule),
            "levels": levels,
        }
        self._files.create_json(self._manifest(self._version + 1), manifest)
        referenced_runs = {
            run_name for level in [*self.levels, *levels] for run_name in level
        }
        self._version, self.last_batch, self.levels = (
            self._version + 1,
            batch_id,
            levels,
        )
        for run_name in self._own_runs.keys() - referenced_runs:
            self._own_runs.pop(run_name).remove()

    def clean(self, docs_df: DataFrame, occurrences_df: DataFrame) -> DataFrame:
        """Remove duplicate lines based on all batches indexed so far. See :func:`dedup_lines` for the output."""
        duplicates_df = (
            self._merged(self._runs())
            .filter(F.col("n_docs") >= self._rule.least_docs)
            .drop("n_docs")
        )
        matched_df = skew_aware_join(
            occurrences_df, duplicates_df, "line_hash", row_id=["doc_id", "line_no"]
        )
        lines_to_drop_df = matched_df.filter(
            ~F.col("doc_id").eqNullSafe(F.col("keeper"))
        )
        # Serialize the line numbers to JSON so they count towards the row size used to choose the join strategy.
        dropped_col = unique_column_name(docs_df, "lost")
        line_nos_json = F.to_json(F.collect_set("line_no")).alias(dropped_col)
        drops_by_doc = stage(
            lines_to_drop_df.groupBy("doc_id", "text_hash").agg(line_nos_json)
        )
        joined_df = join_null_safe(
            docs_df,
            drops_by_doc,
            {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")},
        )

        def drop_lines(lines: Column, dropped_line_nos: Column) -> Column:
            retained_line_nos = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), dropped_line_nos
            )
            cleaned_text = F.array_join(
                F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
            )
            return F.struct(
                F.when(F.size(dropped_line_nos) > 0, cleaned_text)
                .otherwise(F.col("text"))
                .alias("text"),
                F.size(lines).cast("long").alias("n_lines"),
                F.size(dropped_line_nos).cast("long").alias("n_dropped"),
            )

        dropped_line_nos = F.from_json(
            F.coalesce(dropped_col, F.lit("[]")), "array<int>"
        )
        inputs = F.struct(
            F.split(text_or_empty("text"), "\n").alias("lines"),
            dropped_line_nos.alias("dropped"),
        )
        return expand_struct(
            joined_df,
            evaluate_once(inputs, lambda x: drop_lines(x["lines"], x["dropped"])),
        ).drop(dropped_col)

    def ingest(self, batch_id: int, docs_df: DataFrame) -> DataFrame:
        """Index a batch of documents and return it deduplicated. The output of earlier batches is not updated.

        A duplicate line is retained in the largest ``doc_id`` seen so far, so with increasing IDs each batch retains
        it in one document.
        """
        occurrences_df = stage(self._rule.occurrences(docs_df)).rows
        self.add(batch_id, occurrences_df)
        return self.clean(docs_df, occurrences_df)

    def _manifest(self, version: int) -> str:
        return f"{self._folder}/manifests/{version:010}.json"

    def _compacted(self, levels: list[list[str]], run_name: str) -> list[list[str]]:
        """Return the levels after adding a run to the lowest one and recursively compacting any that are full."""
        lowest_level = [*(levels[0] if levels else []), run_name]
        higher_levels = levels[1:]
        if len(lowest_level) < self._runs_per_level:
            return [lowest_level, *higher_levels]
        return [
            [],
            *self._compacted(
                higher_levels,
                self._write(self._merged([self._open(name) for name in lowest_level])),
            ),
        ]

    def _runs(self) -> list[DataFrame]:
        return [self._open(run_name) for level in self.levels for run_name in level]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return (
            reduce(_merge_runs, runs)
            if runs
            else self._spark.createDataFrame([], _RUN_SCHEMA)
        )

    # Spark only tracks bucketing in its catalog. The tables are external, so dropping them leaves the files in place.
    def _write(self, counts_df: DataFrame) -> str:
        table_name = f"run_{uuid4().hex}"
        run_folder = OwnFolder(self._spark, self._folder, "run")
        self._own_runs[run_folder.name] = run_folder
        writer = counts_df.repartition(self._buckets, "line_hash").write.bucketBy(
            self._buckets, "line_hash"
        )
        writer.sortBy("line_hash").saveAsTable(
            table_name, format="parquet", path=run_folder.path
        )
        self._spark.sql(f"DROP TABLE {table_name}")
        return run_folder.name

    def _open(self, run_name: str) -> DataFrame:
        table_name = f"run_{uuid4().hex}"
        location = f"{self._folder}/{run_name}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
            f"INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        run_df = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return run_df


def dedup_lines(
    docs_df: DataFrame, rule: LineDedupRule = LineDedupRule(), batches: int = 4
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    The corpus is loaded into a new :class:`LineIndex` in ``batches`` batches and deduplicated once all are indexed, so
    the result does not depend on the batch count. Hot keys, such as a line found in a third of all documents, are
    pre-aggregated before the shuffle and spread across tasks by a skew-aware join.

    Texts are split on line feeds. A null or empty text counts as one line and is unchanged; a text with every line
    removed becomes empty. The document that retains a line retains all its copies. Rows with the same ``doc_id`` count
    as one document but are cleaned individually; null is treated as a single ID that sorts first. Empty input gives
    empty output.
    """
    spark = docs_df.sparkSession
    index = LineIndex(spark, allocate_temp_folder(spark, "line-runs"), rule)
    path = allocate_temp_folder(spark, "lines")
    lines_df = rule.occurrences(docs_df).withColumn(
        "batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    )
    lines_df.write.partitionBy("batch").parquet(path)
    lines_df = spark.read.schema(lines_df.schema).parquet(path)
    for batch_id in range(batches):
        index.add(batch_id, lines_df.filter(F.col("batch") == batch_id))
    return index.clean(docs_df, lines_df.drop("batch"))


def _merge_runs(one: DataFrame, other: DataFrame) -> DataFrame:
    # Avoid union + groupBy: over bucketed scans, Spark 4.1 skips the shuffle without aligning the buckets.
    joined_df = one.join(
        other.toDF("line_hash", "more_docs", "other_keeper").hint("merge"),
        "line_hash",
        "full",
    )
    n_docs = F.zeroifnull("n_docs") + F.zeroifnull("more_docs")
    return joined_df.select(
        "line_hash",
        n_docs.alias("n_docs"),
        F.greatest("keeper", "other_keeper").alias("keeper"),
    )
