"""Streaming air-quality jobs: the hourly index, rolling and regional levels, alert rates and notifications."""
