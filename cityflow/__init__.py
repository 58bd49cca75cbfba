"""Loads city open-data feeds into Parquet tables and builds marts, reports and alerts on Spark."""

__version__ = "0.1.0"
