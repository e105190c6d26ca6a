"""Batch jobs over the stored tables.

Each job consists of a DataFrame transformation and a ``(spark, data_dir)`` entry point that reads its tables.
Jobs that persist results take an ``output`` path, which defaults to the session's scratch directory.
"""
