"""Predefined queries over a directory of the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a
new directory under ``spark.checkpoint.dir``; call the job in ``plans`` or ``streaming`` to choose
the output path yourself. The ``*_sql`` module next to each query module holds the equivalent
DuckDB SQL, and the tests compare the results of the two.
"""
