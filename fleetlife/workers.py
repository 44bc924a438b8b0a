"""Reduce garbage collection overhead for short tasks in Python workers."""

import gc
from functools import cache


@cache
def freeze_imports() -> None:
    """Exclude already loaded objects from garbage collection. Call inside a task, before it reads its input.

    Workers run GC after every task, and traversing pandas and Arrow objects can take longer than the task itself.
    """
    gc.collect()
    gc.freeze()
