"""Predefined queries that run each job and report with default settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the tables defined in :mod:`mastline.sources.tables`. Queries that write files use
a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide reference implementations in
plain DuckDB SQL, using standard per-machine window functions; the tests compare the two.
"""
