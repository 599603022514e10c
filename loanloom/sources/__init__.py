"""Readers, writers and table storage. Paths may be on any file system that Spark can access."""
