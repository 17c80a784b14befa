"""Data quality checks for uploads, the catalog and matches, run before and after enrichment."""
