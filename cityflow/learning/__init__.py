"""Spark MLlib regression, classification and clustering models trained on the raw tables."""
