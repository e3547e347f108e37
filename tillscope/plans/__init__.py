"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Intermediate tables are written to the application's scratch directory; call the jobs directly to
choose the output path. Each module's `*_sql` counterpart holds the DuckDB SQL reference
implementations that the tests compare its queries against.
"""
