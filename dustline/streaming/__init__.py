"""Structured Streaming jobs.

Each job is a ``start_...`` function that takes a ``StreamRun`` and the addresses of its input and
outputs. A companion ``..._stream(spark, data_dir)`` function replays a stored table through
the same job and returns its output.
"""
