"""Named queries that take a SparkSession and a data directory and compose tables, operators and jobs.

Each subpackage has a ``queries`` module. Next to it, a ``.sql`` file named after each query holds the
DuckDB reference SQL that the tests compare it against. A query that runs a job gives it a new output path
in the shared checkpoint directory and returns the job's published output.
"""
