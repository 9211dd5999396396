"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory contains the datasets defined in `logweir.sources.datasets`. Queries that run a
job give it a new directory under `spark.checkpoint.dir` and read their results from its output.
The `.sql` files next to each `queries.py` are DuckDB equivalents; the tests compare the results.
"""
