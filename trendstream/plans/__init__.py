"""The named jobs.  Each is a function ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is the folder holding the feed's Parquet tables.  Some modules
also carry DuckDB SQL that states the same result independently, used as a
cross-check in the tests.
"""
