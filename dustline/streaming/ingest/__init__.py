"""Ingestion jobs that load raw messages and published results into the store, decoupled from analytics."""
