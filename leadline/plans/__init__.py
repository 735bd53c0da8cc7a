"""Predefined queries of the form ``query(spark, folder)`` over a folder of Parquet tables.

The input folder is never modified. Queries that write use a new store in the cluster's shared folder,
so they act as dry runs of their jobs. Each module has an independent reference implementation in
DuckDB SQL alongside it; the tests compare the two.
"""
