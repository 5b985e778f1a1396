"""Predefined queries over a directory of Parquet tables, each taking ``(spark, data_dir)``.

Each query module has a matching ``*_sql`` module with equivalent DuckDB reference SQL.
"""
