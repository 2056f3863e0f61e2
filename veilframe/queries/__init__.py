"""Predefined jobs for the retail database described in `retail`.

Each job takes (spark, data_dir) and returns a DataFrame. Jobs that persist data write it to a new
site under `spark.checkpoint.dir`. When a result is deterministic, a constant next to the job holds
the equivalent DuckDB SQL, which computes it directly from the unmasked tables.
"""
