"""Data sources and sinks outside the warehouse: files, databases and snapshots."""
