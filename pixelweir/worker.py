"""One-time tuning of the Python worker processes that run this package's Spark tasks."""

import gc
from importlib import import_module

import numpy as np
from pyspark import TaskContext

_MALLOC_WARMUP_BYTES = 31 * 2**20


def tune_if_worker() -> None:
    if TaskContext.get() is None:
        return
    # Workers run GC after every task, and traversing the imported libraries' objects takes longer
    # than a training step. Freeze them, since they live as long as the worker anyway.
    import_module("pandas")
    gc.freeze()
    # Freeing a block this large raises malloc's mmap threshold, so smaller blocks get reused.
    # Otherwise a narrow network spends a third of its time on page faults for temporary arrays.
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)
