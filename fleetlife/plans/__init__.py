"""Batch jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write data also accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in plain SQL, the matching ``*_sql`` module
provides a DuckDB reference query, and the tests compare the job's result against it.
"""
