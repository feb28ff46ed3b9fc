import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskweave.operators import skew, timeline
from riskweave.session import build_session
from riskweave.sources.recording import Recording
from tests.made_up import SyntheticRecording, make_edge_case_recording


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        # Use all cores and retry a failed task once.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "2m",
        # The suite is many short tests, so the C2 JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("riskweave tests", spark_conf)


@pytest.fixture(scope="session")
def recorded_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward() -> SyntheticRecording:
    return make_edge_case_recording(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def lower_size_limits(patch: pytest.MonkeyPatch) -> None:
    patch.setattr(skew, "PROBE_FRACTION", 1.0)
    patch.setattr(skew, "COPIES_PER_STEP", 3)
    patch.setattr(timeline, "MIN_SEGMENT_ROWS", 3)


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force the large-input code paths on small data: no broadcast joins, split hot keys, segmented timelines."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    lower_size_limits(monkeypatch)


@pytest.fixture(scope="class")
def hard_settings() -> Iterator[dict[str, str]]:
    """Class-scoped ``as_if_large`` for tests that create their own sessions. Also sets an unusual time zone."""
    with pytest.MonkeyPatch.context() as patch:
        lower_size_limits(patch)
        yield {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "America/St_Johns",
        }


@pytest.fixture
def record(spark, tmp_path_factory) -> Callable[[SyntheticRecording], Recording]:
    """Return a function that writes synthetic input to a new directory and opens it as a ``Recording``."""
    return lambda synthetic: Recording(
        spark, synthetic.write(tmp_path_factory.mktemp("recording"))
    )
