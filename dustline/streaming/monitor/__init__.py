"""Pollution monitoring jobs: sliding averages and alerts with different policies for late and invalid data."""
