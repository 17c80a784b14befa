"""Readers and writers for study tables, history folders, TSV outputs and stored tables."""
