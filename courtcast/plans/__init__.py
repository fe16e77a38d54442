"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds plain DuckDB SQL reference queries for the corresponding job module.
The tests compare job results against them; no job depends on them.
"""
