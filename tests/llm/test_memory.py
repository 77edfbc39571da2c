"""Python workers give back what a task needed."""

import os

import numpy as np

from mentionlens.llm.text import frees_memory


def resident_mb():
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_free_memory_goes_back_to_the_system():
    kept = []

    @frees_memory
    def task(batches):
        blocks = [np.ones(100_000, np.uint8) for _ in range(3000)]
        kept.append(blocks[-1])  # keeps the C library from shrinking its heap by itself
        yield from batches

    before = resident_mb()
    assert list(task(iter([1, 2]))) == [1, 2]
    assert resident_mb() - before < 100
