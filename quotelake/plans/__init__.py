"""Predefined queries that each take ``(spark, data_dir)`` and return a DataFrame.

A plan runs one job or report on input tables from ``data_dir``, which it treats as read-only.
If the job writes output, the plan uses a new ``Workspace`` and returns the data read back from it.
"""
