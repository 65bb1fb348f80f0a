"""Jobs over the landed tables: each takes ``(spark, table_dir)`` and returns a DataFrame."""
