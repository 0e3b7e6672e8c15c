"""Sensor telemetry on Spark: ingest polled device feeds, compute rollups, and monitor data quality and health."""

__version__ = "0.1.0"
