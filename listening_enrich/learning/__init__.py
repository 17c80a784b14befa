"""Models that fill gaps left by matching and enrichment, each evaluated on held-out data."""
