"""Scalar expressions built from native Spark functions; none of them starts a Python worker."""
