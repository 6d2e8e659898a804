"""Reusable DataFrame transformations that the jobs and reports are built from."""
