"""Structured Streaming jobs that keep warehouse tables up to date.

Each job takes a stream and a warehouse and returns the running query. `repeats` and `weeks` use event
time: a watermark bounds their state, and late records are tracked explicitly. The other jobs process
rows no matter how late they arrive and persist their state in tables.
"""
