"""Incremental updates and maintenance for stored histories, matches and catalog tables."""
