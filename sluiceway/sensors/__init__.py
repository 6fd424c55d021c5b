"""Time series analysis of validated readings. A sensor is a (device, event type) pair."""
