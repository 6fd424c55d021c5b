"""Platform health monitoring: SLAs, run metrics, freshness, volumes and low-cost approximations."""
