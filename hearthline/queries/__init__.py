"""Predefined queries over a directory of landing-zone tables. Each query is a function taking ``(spark, data_dir)``.

Queries that write output use a new directory under the shared checkpoint directory. Each query module has a matching
``*_sql`` module with the equivalent DuckDB SQL; the tests compare their results.
"""
