"""Structured Streaming jobs.

Each job is a :class:`~riskweave.streaming.job.StreamJob` that runs on live topics until it is stopped. It is
paired with a named query, a function of ``(spark, data_dir)`` that replays a full recording through the same
job and returns the output. The ``sql`` folder contains the reference SQL that the tests compare these
results against.
"""
