"""Python workers that hold little memory while they wait for their next task.

Spark keeps a worker's process for later tasks. What a task has freed stays with the
process, though, often a hundred megabytes, and is missing elsewhere on the machine.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")


def return_memory() -> None:
    """Give freed memory back to the system, as far as its C library has a call for that."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def frugal(run: Callable[[Iterator[T]], Iterator[T]]) -> Callable[[Iterator[T]], Iterator[T]]:
    """Let a function over the batches of a task give its memory back when the task ends."""
    @functools.wraps(run)
    def task(batches: Iterator[T]) -> Iterator[T]:
        try:
            yield from run(batches)
        finally:
            return_memory()

    return task
