"""Memory of the Python workers that run Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

ArrowFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def returning_memory(run: ArrowFunction) -> ArrowFunction:
    """A ``mapInArrow`` function that gives unused memory back to the machine when its task ends.

    Spark keeps workers for later tasks, and Arrow keeps memory that it has once had, so idle workers would hold on
    to it while others need it.
    """

    @wraps(run)
    def returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return returned
