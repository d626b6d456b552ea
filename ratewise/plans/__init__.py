"""Jobs: each reads the tables it needs from a folder and returns its result DataFrame.

A job is a function ``(spark, tables_dir) -> DataFrame``; the folder holds one
``<name>.parquet`` per table.
"""
