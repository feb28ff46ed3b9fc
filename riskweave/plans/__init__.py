"""Batch reports and table maintenance.

Each transformation is a function of DataFrames. It is followed by a named query, a function of
``(spark, data_dir)`` that applies it to a :class:`~riskweave.sources.recording.Recording`. The ``sql``
folder contains equivalent plain SQL queries, which the tests use as reference implementations.
"""
