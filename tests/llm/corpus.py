"""Builders for test corpora. All texts here are synthetic."""

import random
import tracemalloc
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame coalesced to two partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and optionally language and source."""
    rows_with_defaults = (
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    )
    return make_df(spark, rows_with_defaults, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one with a dot in its name."""
    return df.withColumns({name: F.lit("mine") for name in [*names, "dotted.name"]})


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi nu pe ra si to vu ze"
) -> list[str]:
    """Generate random words of two to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Call ``func`` and return its peak traced memory usage in bytes."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Python, pandas or Arrow UDF."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
