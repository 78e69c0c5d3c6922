"""Frees what operators keep in reused Python workers once other operators run there."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark import TaskContext

# For each function that frees an operator's state: the last task that used it, by its number here.
LAST_USE: dict[Callable[[], None], int] = {}
NUMBERS = count(1)
CURRENT = {"task": None, "number": 0}


def in_use(free: Callable[[], None] | None = None) -> None:
    """To be called in a task before the state that `free` frees is used, or without any.

    What neither this task nor the one before it on this worker used is freed. Operators that share a
    stage therefore keep theirs.
    """
    context = TaskContext.get()
    task = context.taskAttemptId() if context else None
    if task != CURRENT["task"]:
        CURRENT.update(task=task, number=next(NUMBERS))
    if free:
        LAST_USE[free] = CURRENT["number"]
    for other in [other for other, number in LAST_USE.items() if number < CURRENT["number"] - 1]:
        del LAST_USE[other]
        other()
