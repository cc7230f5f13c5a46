"""Readers and writers for dumps, reports and tables, on any file system that Spark supports."""
