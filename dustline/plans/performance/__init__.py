"""Performance analysis of the monitor: query metrics, load tests, benchmark files and latency."""
