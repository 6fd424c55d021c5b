"""The curated layer: tables built from core for dashboards and reporting tools."""
