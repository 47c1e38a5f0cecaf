"""Data sources and sinks: snapshots, the warehouse, feeds, backups and stored pages."""
