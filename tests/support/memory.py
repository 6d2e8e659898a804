"""Measure the peak memory usage of a function call."""

import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context


def measure_peak_bytes(function, *arguments):
    """Return the call's peak Python memory usage in bytes, measured in a subprocess to isolate it from other tests."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(_run_with_tracemalloc, function, *arguments).result()


def _run_with_tracemalloc(function, *arguments):
    tracemalloc.start()
    function(*arguments)
    return tracemalloc.get_traced_memory()[1]
