"""Jobs that prepare documents as training data for language models.

Each module holds one operator: functions from DataFrame to DataFrame, and the job of
``(spark, table_dir)`` that applies it to the landed tables.
"""
