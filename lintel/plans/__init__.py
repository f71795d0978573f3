"""Batch jobs.

Every job takes ``(spark, input_dir)`` and returns a DataFrame. Jobs that publish files also take
``output_dir``. A ``.sql`` file next to a job defines its expected result as a DuckDB query.
"""
