"""Operators that turn a raw document corpus into training data.

Each module holds one operator that works on any DataFrame with the named
columns, and a job ``(spark, data_dir) -> DataFrame`` in ``jobs`` that applies
it to a folder of tables. Nothing outside this package imports it.
"""
