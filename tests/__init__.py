"""Tests for the listening_enrich package."""
