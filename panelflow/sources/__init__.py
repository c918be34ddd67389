"""Readers and writers: stored tables, landed feed snapshots, the report stream."""
