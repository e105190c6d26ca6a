"""Air quality jobs: time series analysis, regional aggregates, long-term trends, weather and the history store."""
