"""Lightweight models that impute, predict or score telemetry, all fitted using aggregations."""
