"""Audit reports on deliveries, staged rows and loads. None of them modifies the warehouse."""
