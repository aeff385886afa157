"""Test that freed memory is returned to the operating system."""

import mmap
from pathlib import Path

import numpy as np

from auditloom.llm.memory import release_freed_memory


def get_rss_mib():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE >> 20


def test_releases_freed_memory_from_fragmented_heap():
    arrays = [np.ones(1 << 16, np.uint8) for _ in range(2_000)]
    rss_before, arrays = get_rss_mib(), arrays[::20]
    release_freed_memory()
    assert get_rss_mib() < rss_before - 80
    assert all(array.all() for array in arrays)
