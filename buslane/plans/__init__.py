"""Predefined jobs. Each takes a SparkSession and an archive directory and returns a DataFrame.

Jobs that persist tables, checkpoints or models write them to a new directory under
``spark.checkpoint.dir`` and return the data read back from it. Where a job can be expressed in SQL,
``sql/<job>.sql`` contains a DuckDB reference query that the tests compare its output against.
"""
