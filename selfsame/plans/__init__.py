"""Batch jobs.

A job takes a session and ``source``, the location of the input tables, and returns a DataFrame. Jobs that
write tables also take ``target``; without one they write to a new directory under ``spark.checkpoint.dir``.
"""
