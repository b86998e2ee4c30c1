"""Sales warehouse jobs for PySpark.

``sources`` defines, reads and writes tables. ``functions`` contains column expressions and
``operators`` contains DataFrame transformations. ``plans`` and ``streaming`` compose them
into jobs, each a function that takes a SparkSession and a directory of Parquet tables.
"""
