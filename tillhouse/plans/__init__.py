"""Batch jobs that write tables: loads, merges, maintenance and experiments."""
