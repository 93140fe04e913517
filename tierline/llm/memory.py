"""Return freed memory to the system from Python workers, which Spark keeps for later tasks.

Arrow and the C library keep what a task has freed for their next use. A worker that once held much
would stay as large while other tasks, and the JVM beside it, need the memory of the executor.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable

import pyarrow as pa


def give_back() -> None:
    """Release what this process has freed; without the GNU C library, only what Arrow keeps."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def giving_back(step: Callable) -> Callable:
    """A step on a large group that gives back its memory once its result is made."""

    @functools.wraps(step)
    def run(part):
        try:
            return step(part)
        finally:
            give_back()

    return run
