"""Batch analyses of a site.

Functions that take DataFrames implement the logic and accept any input with the declared columns.
Functions that take ``(spark, data_dir)`` are job entry points that read tables from a directory.
Each module's ``_sql`` counterpart defines the reference SQL queries that the tests compare against.
"""
