"""Structured Streaming jobs that keep tables current and can be stopped and resumed at any time."""
