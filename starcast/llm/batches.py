"""Arrow batches in Python workers that hold little memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 1024


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``.

    Results made from them are small too. What the batches took goes back to the system as they are
    used up: a worker lives on after its task, and Arrow would keep the memory for it.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        del batch
        release_memory()
    release_memory()


def release_memory() -> None:
    """Gives Arrow's unused memory back to the system."""
    pa.default_memory_pool().release_unused()
