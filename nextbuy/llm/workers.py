"""Reduce garbage collection overhead between tasks in reused Python workers."""

import gc
from functools import cache

from pyspark import TaskContext


@cache
def freeze_loaded_modules() -> None:
    """Exclude this worker's existing objects from garbage collection.

    Runs once per process and is a no-op outside a task. Spark runs a full collection after every
    task, which would otherwise traverse all NumPy, Arrow and pandas objects each time. Objects
    created by later tasks are collected as usual.
    """
    if TaskContext.get():
        gc.collect()
        gc.freeze()
