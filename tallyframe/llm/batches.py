"""Dealing Arrow batches anew, in parts whose texts have a bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 4 << 20


def parts(batches: Iterable[pa.RecordBatch], text: int, most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in order, in parts of at most ``most`` bytes in column ``text``; a longer text is a part of its own."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy()
        upto = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = int(upto[at - 1]) if at else 0
            stop = int(np.searchsorted(upto, before + most - size, "right"))
            if stop <= at and held:
                yield pa.concat_batches(held)
                held, size = [], 0
                continue
            stop = max(stop, at + 1)
            held.append(batch.slice(at, stop - at))
            size += int(upto[stop - 1]) - before
            at = stop
    if held:
        yield pa.concat_batches(held)
