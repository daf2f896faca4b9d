"""Named queries that run each job and report with fixed parameters against a data directory.

Each takes `(spark, data_dir)` and returns a DataFrame. Input tables are read-only; a job that
modifies a table runs on a copy in the shared checkpoint directory. Where the result can be expressed
in SQL, an equivalent DuckDB query is defined alongside as `<NAME>_SQL`, and the tests compare the two.
"""
