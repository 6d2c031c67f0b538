"""Structured Streaming jobs built on the batch operators.

Each job takes a streaming DataFrame and a folder for its output and checkpoint, and returns the running query. When
restarted on the same folder, it resumes without losing or duplicating rows. By default it processes all available data
and stops; with a trigger interval in ``every`` (such as ``"1 minute"``) it keeps running.
"""
