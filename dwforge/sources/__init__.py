"""Readers for the operational extracts: Parquet tables and CSV feeds."""

from dwforge.sources.tables import read_table, latest_extract, SNAPSHOT

__all__ = ["read_table", "latest_extract", "SNAPSHOT"]
