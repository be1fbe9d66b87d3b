"""Predefined jobs, listed in `registry`.

Each job takes a Spark session and the directory of input tables, and returns its result as a DataFrame.
Jobs that write tables also accept an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`.

A module's `*_sql` counterpart defines the equivalent queries in plain SQL for DuckDB. These queries document
the jobs, and the tests compare the results of both implementations.
"""
