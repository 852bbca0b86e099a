"""Predefined queries: each takes a session and a folder of raw tables and returns a DataFrame.

Queries read and clean only the columns they need. Those that write data also take an `output`
folder, which defaults to a new one under `spark.checkpoint.dir`. The `_sql` modules compute the
same results in DuckDB SQL, as an independent reference for the tests.
"""
