"""What Python workers hold of the batches that they have used."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa

from starcast.llm import packing
from starcast.llm.batches import small_batches

TEXT = b"some words " * 200


def held_mb() -> int:
    return int(re.search(r"\nRssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) >> 10


def test_small_batches_keep_rows_and_order():
    given = [pa.record_batch({"n": pa.array(range(a, b), pa.int64())}) for a, b in ((0, 5), (5, 5), (5, 12))]
    small = list(small_batches(iter(given), rows=3))
    assert [b.num_rows for b in small] == [3, 2, 3, 3, 1]
    assert [n for b in small for n in b.column(0).to_pylist()] == list(range(12))


def test_memory_of_used_batches_is_given_back():
    before = held_mb()
    given = (pa.record_batch({"text": pa.array([TEXT] * 40_000)}) for _ in range(3))
    assert sum(map(len, small_batches(given))) == 120_000
    assert held_mb() - before < 40  # one batch takes 84 MB


def test_places_on_the_curve_come_from_arrow_arrays_as_they_are():
    """Without a copy of a whole batch as Python objects."""
    places = list(packing.curve_keys(iter([pa.array([TEXT, None, b""]), pa.array([TEXT])])))
    assert [len(p) for p in places] == [3, 1] and places[0][0] == places[1][0] and places[0][1] == places[0][2]
    assert np.array(places[1]).dtype == np.int64
