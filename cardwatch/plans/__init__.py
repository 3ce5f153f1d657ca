"""Batch and streaming jobs, one function per report.

Every report function takes ``(spark, data_dir)`` (a folder holding the tables as
``<name>.parquet``) plus keyword parameters, and returns a DataFrame without running it. Job entry
points that write results (``run_*``) take explicit input and output paths.
"""
