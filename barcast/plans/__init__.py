"""Named queries over a directory of market data tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. If a query can be expressed in SQL, the matching
``*_sql`` module provides a DuckDB reference implementation that the tests validate it against.
"""
