"""sheetwise: business analytics over uploaded spreadsheets, expressed as Spark jobs.

Every capability is a plain function from DataFrame to DataFrame (``operators``,
``functions``) or a job of ``(spark, table_dir)`` that reads the landed tables and
returns its result (``plans``, ``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
