"""Structured Streaming jobs that keep warehouse tables up to date as files arrive in an export folder.

By default a job processes the available data, stops, and returns its table; a ``Pace`` can keep it running.
When restarted with the same ``output``, it resumes where it left off; no other job should write there. No job uses an
event-time watermark: late rows are never dropped, and results do not depend on micro-batch boundaries.

The data a micro-batch reads is roughly proportional to its input. Lookups by name use keyed tables, which are built
once and persist across restarts. New IDs come from committed progress watermarks, and other stored rows are read only
within the batch's key or time range, so that scans skip older files.
"""
