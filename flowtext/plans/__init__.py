"""Complete jobs over named input tables.

Each public job function takes ``(spark, data_dir)`` where ``data_dir`` holds
the input tables as ``<table>.parquet``, and returns a DataFrame. Module-level
``*_SQL`` constants state, in DuckDB SQL over the same tables, what some jobs
return; the tests compare the two.
"""
