"""Data sources and sinks: tables, landing folders and scratch storage."""
