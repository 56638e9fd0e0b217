"""Operators that clean, deduplicate, filter and pack text corpora for language-model training."""
