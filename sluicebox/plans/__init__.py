"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Intermediate results
are written to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules define
equivalent queries in plain DuckDB SQL, and the tests compare the two.
"""
