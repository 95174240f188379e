"""What tasks leave behind in the worker processes that run them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def returning_memory(work: Work) -> Work:
    """Work on batches that gives freed memory back to the machine at its end.

    Worker processes outlive their tasks and wait for others. What they keep for reuse is missing
    elsewhere on the machine until then, often over 100 MB in each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    return run
