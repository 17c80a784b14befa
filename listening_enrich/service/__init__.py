"""Enrichment through a remote catalog service: batched calls, retries and response caching."""
