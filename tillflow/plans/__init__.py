"""Predefined queries. Each takes `(spark, data)`, where `data` is a data directory, and returns a DataFrame.

A plan reads the input datasets, applies the restaurant's settings and composes operators and jobs.
Plans that write tables return a DataFrame that reads their output. Given a `warehouse`, they resume from its
tables and saved progress; otherwise they start from scratch in the shared checkpoint directory. Streaming
plans process all available input and stop, unless given a trigger `interval`.

Each module has a companion `<module>_sql` with equivalent DuckDB SQL, which the tests use as a reference.
"""
