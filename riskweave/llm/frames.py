"""Column, join and Arrow helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from riskweave.operators.skew import HASH_TABLE_BYTES
from riskweave.session import get_shuffle_partitions
from riskweave.storage.workspace import StagedData

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text column, using ASCII whitespace as the delimiter."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores so that it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns. ``explode`` stops pushed-down filters from recomputing it."""
    struct_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(struct_col, F.explode(F.array(struct)))
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def hint_shuffle_hash(table: StagedData) -> DataFrame:
    """Hint a shuffle hash join, falling back to sort-merge if the per-task hash table would be too large.

    The table grows with the corpus, so it is never broadcast. A hash join avoids sorting the document texts.
    """
    bytes_per_task = table.size_bytes / get_shuffle_partitions(table.rows.sparkSession)
    return table.rows.hint(
        "shuffle_hash" if bytes_per_task <= HASH_TABLE_BYTES else "merge"
    )


def join_null_safe(
    df: DataFrame, table: StagedData, keys: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join per-document results back to the documents with null-safe equality, dropping the table's join keys.

    ``keys`` maps the table's join key columns to expressions over ``df``.
    """
    left_keys = {key: unique_column_name(df, f"our_{key}") for key in keys}
    right_keys = {key: unique_column_name(df, f"their_{key}") for key in keys}
    value_cols = [column for column in table.rows.columns if column not in keys]
    keyed_df = df.withColumns(
        {left_keys[key]: expr for key, expr in keys.items()}
    ).drop(*value_cols)
    join_conditions = [
        F.col(left_keys[key]).eqNullSafe(F.col(right_keys[key])) for key in keys
    ]
    joined_df = keyed_df.join(
        hint_shuffle_hash(table).withColumnsRenamed(right_keys), join_conditions, how
    )
    return joined_df.drop(*left_keys.values(), *right_keys.values())


def iter_bounded_slices(values: pa.Array) -> Iterator[slice]:
    """Split a binary array into slices of about ``SLICE_BYTES`` to limit how much a task deserializes at once."""
    lengths = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_bytes(
    column: str,
    func_factory: Callable[[], Callable[[bytes], object]],
    return_type: pa.DataType,
) -> Column:
    """Apply a function to the bytes of each value in an Arrow UDF, treating null as empty bytes.

    ``func_factory`` is called once per task to create the function.
    """

    @F.arrow_udf(from_arrow_type(return_type))
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for chunk in iter_bounded_slices(batch):
                yield pa.array(
                    [func(value or b"") for value in batch[chunk].to_pylist()],
                    return_type,
                )

    return apply(F.col(column).cast("binary"))
