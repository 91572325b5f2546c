"""Predefined jobs that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; options are keyword arguments. Jobs that
persist data also take ``store_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. When
rerun with the same directory, loads, searches and streams resume without writing duplicates.
Retraining or re-saving a model either overwrites the run's previous model or creates a new run.

Each module has a ``<module>_sql`` counterpart with DuckDB reference queries to verify its results independently.
"""
