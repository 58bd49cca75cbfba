"""Ingestion monitoring: error alerts and checks on the run log, tables and provider payloads."""
