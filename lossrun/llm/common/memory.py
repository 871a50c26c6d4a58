"""Utilities for releasing a task's working memory to the operating system.

Python workers are reused across tasks, and their allocators retain freed memory. Without an
explicit release, an executor would hold the peak memory of earlier steps while running the next.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

ArrowBatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
ArrowGroupFunction = Callable[[pa.Table], pa.Table]

# Smaller groups free too little memory to justify the system calls.
LARGE_GROUP_BYTES = 1024 * 1024


def with_memory_release(func: ArrowBatchFunction) -> ArrowBatchFunction:
    """Wrap a ``mapInArrow`` function to release its memory when the task ends.

    During the task, Arrow uses the same allocator as NumPy so each can reuse what the other frees.
    """

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        original_pool = pa.default_memory_pool()
        pa.set_memory_pool(pa.system_memory_pool())
        try:
            yield from func(batches)
        finally:
            pa.set_memory_pool(original_pool)
            release_freed_memory()

    return run_and_release


def with_group_memory_release(func: ArrowGroupFunction) -> ArrowGroupFunction:
    """Wrap an ``applyInArrow`` function to release its memory after each large group."""

    def run_and_release(group: pa.Table) -> pa.Table:
        result = func(group)
        if group.get_total_buffer_size() >= LARGE_GROUP_BYTES:
            release_freed_memory()
        return result

    return run_and_release


def release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
