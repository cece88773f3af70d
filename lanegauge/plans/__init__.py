"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Each ``<name>_sql`` module holds the equivalent DuckDB SQL, used as a reference in the tests.
"""
