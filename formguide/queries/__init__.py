"""Built-in queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

The input directory is never modified. Queries that persist data write to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference implementations of its sibling
module's queries, written for clarity rather than speed, and the tests compare the two.
"""
