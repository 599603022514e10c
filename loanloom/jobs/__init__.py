"""Batch entry points. Each takes input paths and an output directory, and returns its main table.

Inputs may be CSV or Parquet. Output names are fixed and unique to each job, so jobs can share
a directory, and a rerun overwrites the previous output.
"""
