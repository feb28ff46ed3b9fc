"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Spark's default is lower because it is compared with estimates from compressed files, not measured row sizes.
DEFAULT_BROADCAST_THRESHOLD = "64m"

_SIZE_UNITS = "kmgtp"


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a named session with log level WARN. The master and resources come from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def is_single_node(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, defaulting to one per core in local mode."""
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None and is_single_node(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size to broadcast, in bytes, or a negative value if broadcasting is disabled."""
    threshold = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
        or DEFAULT_BROADCAST_THRESHOLD
    )
    size = threshold.strip().lower().removesuffix("b")
    if size[-1] in _SIZE_UNITS:
        return int(size[:-1]) * 1024 ** (_SIZE_UNITS.index(size[-1]) + 1)
    return int(size)


def use_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    return forced_settings(
        spark,
        {
            name: defaults[name]
            for name in defaults
            if spark.conf.get(name, None) is None
        },
    )


@contextmanager
def forced_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config with ``settings``, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
