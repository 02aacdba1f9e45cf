"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the underlying
job to choose the output path. Each ``*_sql`` module holds the DuckDB reference SQL for the
corresponding query module, and the tests compare their results.
"""
