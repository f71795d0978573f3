"""Limit Python worker memory. Spark reuses workers, so retained memory affects later tasks."""

from __future__ import annotations

import ctypes
import gc
import sys

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the OS, which Arrow and glibc would otherwise retain."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
