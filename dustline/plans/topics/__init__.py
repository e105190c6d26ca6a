"""Topic analysis: message quality, schema changes, load balance, and replay from dumps."""
