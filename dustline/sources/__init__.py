"""Data sources and sinks: schemas, stored tables, topics and their JSON payloads."""
