"""Predefined jobs and reports over a directory of pipeline tables, called as ``query(spark, data_dir)``.

Queries that write data also accept a ``lake``. If it is omitted, they create a new lake in the cluster's
shared directory. The tables in ``data_dir`` are never modified.

Most queries have a matching ``*_SQL`` constant: a reference implementation in plain DuckDB SQL that is
not optimized for scale. The tests compare the results of the two.
"""
