"""Predefined jobs that run on a folder of input tables.

A job is called as ``job(spark, data)`` and returns a DataFrame; ``data`` is the folder described in
:mod:`raincheck.sources.tables`. Jobs that write tables accept an ``output`` folder, which defaults to
a new one under the session's shared folder. Jobs scoped to one city accept a ``selection``.

The ``sql`` folder contains DuckDB reference queries used to test the jobs that have exact results.
"""
