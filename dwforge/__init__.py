"""dwforge: a PySpark library that stages a wholesaler's operational extracts and builds a
sales star schema (versioned dimensions, calendar, facts) plus the reports run on top of it.

Modules:
  sources    readers for the operational extracts (Parquet tables, CSV feeds, SQLite files)
  functions  column expressions shared by every job (text dates, money, strict integer cells)
  operators  reusable DataFrame operators (checks, twin merge, SCD2, surrogate keys, as-of lookup)
  plans      the jobs: staging refresh, dimensions, facts, warehouse build, reports, models
  streaming  Structured Streaming jobs for order lines
"""

__version__ = "0.1.0"
