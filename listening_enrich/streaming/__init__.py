"""Structured Streaming jobs that incrementally update stored tables.

Exports arrive up to a year late and must never be dropped, so no job sets a watermark. Each job
commits a micro-batch to a `StoredTable` labeled with the batch ID, which makes replaying a batch
after a restart idempotent.
"""
