"""Structured Streaming jobs.

Each `start_*` function takes a stream and a checkpoint folder, and returns the running query. With
an `interval`, the query runs until stopped; without one, it processes the available data and
terminates. Restarting it with the same folders resumes from the checkpoint.

These jobs accept arbitrarily late events, so none of them uses a watermark.
"""
