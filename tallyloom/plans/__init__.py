"""Prebuilt jobs for the credit-risk tables (``risk``) and the wide account tables (``value``).

A job is a function ``(spark, input_dir, ...)`` that returns a DataFrame. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module
reimplements its sibling module in DuckDB SQL, as an independent reference for the tests.
"""
