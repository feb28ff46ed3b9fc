"""Run the cases of a parametrised test in parallel.

On small inputs, a query mostly waits on a sequence of short Spark jobs, leaving most cores idle.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

THREADS = 6


def run_in_parallel(
    request: pytest.FixtureRequest,
    run_case: Callable[[SparkSession, str], object],
    spark_conf: Mapping[str, str],
) -> dict[str, Future]:
    """Call ``run_case`` in a new session for each selected ``name`` parameter of the requesting test class.

    Return the completed futures, keyed by name.
    """
    spark = request.getfixturevalue("spark")
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    # The first foreachBatch call in a process initialises its callbacks and is not thread-safe, so make it up front.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)

    def run_in_new_session(name: str) -> object:
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return run_case(session, name)

    with ThreadPoolExecutor(THREADS) as pool:
        return {name: pool.submit(run_in_new_session, name) for name in names}
