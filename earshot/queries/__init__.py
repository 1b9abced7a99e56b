"""Predefined queries over a folder of the service's Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take an
``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

If a query can be expressed in plain SQL, a constant named after it holds a DuckDB reference implementation, written
without regard for scale. The tests assert that both return the same result.
"""
