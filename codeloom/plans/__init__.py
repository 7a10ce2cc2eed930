"""Jobs: each takes (spark, tables_dir) and returns one result DataFrame.

The ``*_frames`` helpers beside them take DataFrames, so callers can feed
tables from any source (Parquet, JDBC, CSV) into the same plan.
"""
