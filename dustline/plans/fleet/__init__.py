"""Sensor fleet jobs: clock skew, health, registry entries and consistency with neighbouring sensors."""
