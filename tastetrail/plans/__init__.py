"""Batch jobs. Each takes a SparkSession and the directory of the store's tables and returns a DataFrame.

Jobs that persist their result take an ``output_dir``; without one they write to a new directory under
``spark.checkpoint.dir``. A module ``x_sql`` holds the DuckDB SQL reference queries for module ``x``.
"""
