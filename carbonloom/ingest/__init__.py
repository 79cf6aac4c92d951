"""Ingest CSV deliveries that may contain malformed lines, tracking the status of every line."""
