"""Structured Streaming jobs over landed files: incremental ingest, running daily
totals, hourly request counts and the streaming request quota.

Each job reads a folder of landed Parquet files with a declared schema, keeps its
progress in a checkpoint folder (so a restart resumes without repeating or losing
lines) and writes a table. Runs use ``trigger(availableNow=True)``: everything landed
so far is processed, then the query stops.
"""
