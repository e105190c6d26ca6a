"""Document quality filtering, using rules with anomaly detection and a trained classifier."""
