"""Structured Streaming jobs that update stored tables as items, orders, changes and archives arrive."""
