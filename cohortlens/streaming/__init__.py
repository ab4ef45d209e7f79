"""Structured Streaming jobs that keep tables current as deliveries land in a folder.

Every job reads a file source with a checkpoint (each file is processed once
across stops and restarts) and applies each micro-batch with ``foreachBatch``
as an idempotent merge, so a batch replayed after a failure writes the same
rows again instead of duplicating them.
"""
