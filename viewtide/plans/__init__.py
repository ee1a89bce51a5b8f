"""Predefined plans that run each job, report and model against a dataset folder.

A plan takes ``(spark, data_dir)`` and returns a DataFrame. Job plans run in a new folder under
``spark.checkpoint.dir`` and return the job's stored output; the input dataset is never modified.

Where a plan's result can be expressed in SQL, a constant next to the plan holds a DuckDB reference query,
written for clarity rather than scale. The tests compare each plan with its reference query.
"""
