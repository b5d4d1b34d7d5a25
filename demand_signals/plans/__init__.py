"""Predefined queries and jobs.

A query takes ``(spark, data_dir)``, where ``data_dir`` contains the input tables, and returns a DataFrame.
A job also takes an ``output_dir`` and writes tables there, defaulting to a new scratch directory.
Each ``*_sql`` module reimplements the corresponding module in DuckDB SQL, as an independent check.
"""
