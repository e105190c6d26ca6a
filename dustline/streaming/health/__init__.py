"""Streaming health checks for the sensors and the platform that processes their data."""
