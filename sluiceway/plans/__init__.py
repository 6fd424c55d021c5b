"""Warehouse ETL jobs: staging, validation, upsert and the pipelines that combine them."""
