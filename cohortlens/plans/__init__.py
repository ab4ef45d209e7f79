"""Batch jobs that write tables and report files: loads, merges and report runs."""
