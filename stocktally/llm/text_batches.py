"""Whole texts from Arrow batches, in groups of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate
from sys import getsizeof

import pyarrow as pa

#: Bytes of text that an operator works on at once; a longer text is a group of its own.
GROUP_BYTES = 2_000_000
#: Memory that a worker spends on remembered results.
REMEMBERED_BYTES = 240_000_000
#: What an entry of a dictionary takes beside its key and value.
ENTRY_BYTES = 100


def text_groups(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their texts as UTF-8; a null text is empty."""
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        sizes = pa.compute.binary_length(texts).fill_null(0).to_pylist()
        start, ends = 0, list(accumulate(sizes, initial=0))
        for stop in range(1, len(sizes) + 1):
            if stop == len(sizes) or ends[stop + 1] - ends[start] > GROUP_BYTES:
                part = texts.slice(start, stop - start).fill_null(b"").to_pylist()
                yield batch.slice(start, stop - start), part
                start = stop


class Remembered(dict):
    """Results of a function by argument; those not asked for lately are forgotten.

    Keys and values together take at most ``limit`` bytes, however long they are.
    """

    def __init__(self, function: Callable, limit: int = REMEMBERED_BYTES):
        super().__init__()
        self.function, self.limit, self.older = function, limit // 2, {}
        self.taken = 0

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        size = getsizeof(key) + getsizeof(value) + ENTRY_BYTES
        if size > self.limit:
            return value
        if self.taken + size > self.limit:
            self.older = dict(self)
            self.clear()
            self.taken = 0
        self.taken += size
        self[key] = value
        return value
