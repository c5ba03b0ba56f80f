"""Reports and jobs, with one package per subject area.

Each module provides DataFrame transformations and *queries*: functions that take
``(spark, data_dir)`` and apply a transformation to the tables in that directory. Queries that
write tables also take an ``output_dir``. Each writes to its own subdirectory, so all jobs can
share one ``output_dir``; if it is omitted, output goes to a new directory in the shared workspace.

Each query has a ``.sql`` file of the same name with an independent DuckDB reference
implementation.
"""
