"""Batch jobs and reports, each a function that takes a SparkSession and a directory of tables.

Where a job's result can be expressed in SQL, a ``<job>.sql`` file next to its code provides a
reference query in the DuckDB dialect. The tests compare the job's output against that query.
"""
