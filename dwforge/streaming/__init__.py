"""Structured Streaming jobs over order lines: exactly-once ingestion into staging and a
continuously maintained daily turnover table."""
