"""Memory management for Python workers, which Spark reuses across the stages of a job."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Return memory to the OS that Arrow and NumPy have freed but their allocators still hold.

    The allocators cannot share memory, so a worker would otherwise grow to the sum of their peaks.
    """
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
