"""Predefined queries over a directory of input tables: ``query(spark, data_dir) -> DataFrame``.

A query that runs a job writes to a scratch directory and returns the job's output; call the job
directly to persist it. Where a query can be expressed in DuckDB SQL, the reference statement
follows the query as ``<NAME>_SQL`` and the tests compare their results.
"""
