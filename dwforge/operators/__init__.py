"""Reusable DataFrame operators: constraint checks, twin merge, slowly changing dimensions,
surrogate keys, as-of lookups, global ordered scans, hierarchies and versioned publishing."""
