"""Streaming forecast jobs: score published reports, and retrain when the alert rate becomes critical."""
