"""Structured Streaming jobs.

Every job handles arbitrarily late data, resumes from its checkpoint, and writes replayed
micro-batches idempotently. Without an ``interval``, a job processes all available data and stops;
with one, such as ``"1 minute"``, it keeps running.
"""
