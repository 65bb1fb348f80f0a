"""Readers and writers for landed tables and files."""
