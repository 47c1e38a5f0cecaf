"""Batch jobs that validate their tables, write and publish loads, and report counters."""
