"""Analyses of enriched listening histories: taste, sessions, audiences and similarity."""
