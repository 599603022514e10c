"""Structured Streaming entry points.

Each starts a query that reads incoming files from a directory and maintains a table in an output directory.
The checkpoint is stored alongside the table, so a restarted query resumes without data loss or duplicates.
"""
