"""Streaming and historical analytics for air-quality sensor networks, on Apache Spark."""

__version__ = "0.1.0"
