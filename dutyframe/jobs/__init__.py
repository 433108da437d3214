"""One function per named query.

Each takes ``(spark, root)``, where ``root`` holds the input tables as
``<name>.parquet``, and returns a lazy DataFrame over the whole tables.
"""
