"""Readers and writers. They accept any Hadoop-compatible path and never delete existing data."""
