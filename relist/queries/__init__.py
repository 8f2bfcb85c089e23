"""Predefined queries over a folder of Parquet tables, each a function of (spark, data_dir).

The queries dry-run the jobs: input tables are only read, and each job writes its own copies of the
targets to a new folder under `spark.checkpoint.dir`. Each query returns the output an operator would
review after the run. The `*_sql` modules define the expected results in DuckDB SQL for the tests.
"""
