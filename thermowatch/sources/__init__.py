"""Data sources and sinks: input tables, folders of files, output tables and scratch storage."""
