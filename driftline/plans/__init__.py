"""Predefined jobs that run on a directory of landing tables.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write also take `output`, a new
directory for their tables, which defaults to a fresh directory under `spark.checkpoint.dir`.

Each `*_sql` module defines the expected results of the corresponding jobs in DuckDB SQL, and the tests
compare the two. No job runs that SQL.
"""
