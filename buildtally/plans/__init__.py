"""Ready-to-run queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write output take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each query that can be expressed in SQL has a DuckDB reference implementation, `<NAME>_SQL`. The reference
SQL is written for clarity rather than scale, and the tests check the query's result against it.
"""
