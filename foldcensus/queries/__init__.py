"""Predefined jobs that run on a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``out``, the root of their :class:`~foldcensus.plans.folders.Folders`. Reusing a root updates or
resumes the existing output; if ``out`` is omitted, output goes under ``spark.checkpoint.dir``.

The matching ``*_sql`` modules contain equivalent DuckDB queries, used as references in the tests.
"""
