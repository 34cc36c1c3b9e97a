"""Predefined queries over a directory of tables. Each takes ``(spark, sf_dir)``.

Queries that write output run their job in a new directory under ``spark.checkpoint.dir`` and
return the written data. Queries that can be expressed in SQL are paired with an equivalent DuckDB
statement, and the tests compare their results.
"""
