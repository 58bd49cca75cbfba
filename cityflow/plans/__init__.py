"""Batch jobs that modify a warehouse: loads, backfills, corrections and maintenance."""
