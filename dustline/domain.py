"""Shared domain constants: pollutants, the report window and the alert threshold."""

from datetime import timedelta

# Coarse and fine particulate matter, as named in sensor messages.
POLLUTANTS = ("P1", "P2")

# A report is the mean over a 15-minute window sliding every 5 minutes; a mean strictly above 100 is an alert.
REPORT_WINDOW_DURATION = timedelta(minutes=15)
REPORT_SLIDE_DURATION = timedelta(minutes=5)
ALERT_THRESHOLD = 100.0

# Watermark delay: how long a streaming job waits for late data before closing a window.
DEFAULT_LATENESS = timedelta(minutes=5)

# A sensor that sends nothing for longer than this is considered silent.
SILENCE_TIMEOUT = timedelta(minutes=15)

# A series is one sensor's levels of one pollutant; a report is one window of a series.
SERIES_KEY = ("sensor_id", "pollution_type")
REPORT_KEY = (*SERIES_KEY, "window_start")
