"""Ready-to-run jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each `*_sql` module holds equivalent DuckDB reference queries, which the
tests use to validate the jobs.
"""
