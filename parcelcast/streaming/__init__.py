"""Structured Streaming jobs that incrementally update stored tables.

Each job has a ``start_*`` function that takes any stream and returns the running query, and a
``(spark, data_dir)`` entry point that processes all available files and returns the result.
When restarted with the same output folder, a job resumes without losing or duplicating rows.
No job sets a watermark, because late-arriving rows must never be dropped.
"""
