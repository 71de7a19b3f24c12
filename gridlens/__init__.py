"""Grid analytics on Spark: feeds of grid events and meter readings to curated
tables and to per-feeder continuity, asset-health and commercial-loss tables."""

__version__ = "0.1.0"
